"""Pack tokenised documents into sequences of bounded length, splitting only documents that exceed the capacity.

The result is a best-fit decreasing bin packing of the whole corpus, regardless of its partitioning. Only a histogram
of piece lengths is collected to the driver; each piece is assigned a sequence by its rank among pieces of equal length.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.arrays import collect_in_order
from fitloom.functions.numbers import truncating_div
from fitloom.llm.best_fit import Run, best_fit_decreasing
from fitloom.llm.corpus import select_id_and_text
from fitloom.llm.text_arrays import (
    to_binary_array,
    sizes_to_bounds,
    group_ids,
    positions_in_group,
    limit_text_batch_size,
    iter_text_slices,
)
from fitloom.llm.tokenizing import load_tokenizer, make_text_encoder
from fitloom.operators.joins import HotKeys
from fitloom.storage import store

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
RUN_SCHEMA = ", ".join(f"{name} bigint" for name in Run._fields)
# Larger than the usual slice size, because each slice builds a lookup table of the fragments seen so far.
ENCODING_SLICE_BYTES = 3 * 2**20
MIN_SHARD_PIECES, MAX_SHARD_PIECES = 100, 20_000
TARGET_SHARDS = 4096
GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def tokenize_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    number_rows: bool = False,
) -> DataFrame:
    """Tokenise each row's ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each output row has ``doc_id``, the zero-based ``piece`` index, the ``start`` and ``length`` of its tokens within
    the document, and ``token_ids`` encoded as little-endian uint32. Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields just ``end_id``. Every row is tokenised without truncation, including
    duplicates and rows with a null id. Other columns are ignored, and empty input gives an empty result.
    ``number_rows`` adds a unique ``row_no`` to distinguish copies of a document.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive.")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(*broadcast_tokenizer.value)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], ENCODING_SLICE_BYTES):
                encoded = encode(batch["text"][row_slice].cast(pa.string()))
                bounds = encoded.offsets.to_numpy().astype(np.int64)
                token_ids = np.insert(encoded.flatten().to_numpy(), bounds[1:], end_id)
                yield _split_into_pieces(
                    batch[row_slice].drop_columns("text"),
                    token_ids,
                    np.diff(bounds) + 1,
                    capacity,
                )

    limit_text_batch_size(docs.sparkSession)
    if not number_rows:
        return select_id_and_text(docs).mapInArrow(tokenize, PIECE_SCHEMA)
    numbered_df = select_id_and_text(docs).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    return numbered_df.mapInArrow(tokenize, f"{PIECE_SCHEMA}, row_no bigint")


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    key: Sequence[str] = ("doc_id", "piece"),
    interleave: bool = False,
) -> DataFrame:
    """Pack rows by ``length``, adding a dense, zero-based ``sequence_id`` and the ``offset`` within that sequence.

    ``key`` breaks ties between pieces of equal length. Duplicate rows and null keys are packed like any others, and
    existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives an empty result. A length outside
    1 to ``capacity`` raises an error.

    Sequences are numbered by descending length of their first piece, then by a hash of ``key``. Set ``interleave`` to
    train in id order: every range of ids then has a representative mix of lengths.
    """
    stored_df = store(pieces.drop("sequence_id", "offset"))
    length_counts = dict(stored_df.groupBy("length").count().collect())
    plan = list(best_fit_decreasing(length_counts, capacity))
    runs_df = create_local_df(stored_df.sparkSession, plan, RUN_SCHEMA)
    ranked_df = _rank_by_length(stored_df, key, length_counts)
    assigned_df = ranked_df.join(F.broadcast(runs_df), "length").filter(
        "first_rank <= rank and rank < end_rank"
    )
    rank_in_run = F.col("rank") - F.col("first_rank")
    bin_id = F.col("first_bin") + truncating_div(rank_in_run, F.col("per_bin"))
    return assigned_df.select(
        "row.*",
        (_interleave_bins(bin_id, plan) if interleave else bin_id).alias("sequence_id"),
        (F.col("filled") + rank_in_run % F.col("per_bin") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``, in order."""
    piece = F.struct("doc_id", "length", "token_ids")
    return (
        packed.groupBy("sequence_id")
        .agg(collect_in_order(piece, "offset").alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
        )
    )


def _interleave_bins(bin_id: Column, plan: Sequence[Run]) -> Column:
    """Permute bin ids with a golden-ratio stride, which spreads adjacent bins most evenly."""
    n_bins = 1 + max(
        (
            run.first_bin + (run.end_rank - run.first_rank - 1) // run.per_bin
            for run in plan
        ),
        default=0,
    )
    stride = next(
        candidate
        for candidate in count(round(n_bins * GOLDEN_SECTION))
        if math.gcd(candidate, n_bins) == 1
    )
    return (bin_id.cast("decimal(18, 0)") * stride % n_bins).cast("long")


def _split_into_pieces(
    rows: pa.RecordBatch, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    bounds = sizes_to_bounds(n_pieces)
    doc_index = group_ids(bounds)
    piece_index = positions_in_group(bounds)
    ends = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": to_binary_array(
                token_ids.astype("<u4", copy=False), sizes_to_bounds(lengths)
            ),
            **{name: rows[name].take(doc_index) for name in rows.column_names[1:]},
        }
    )


def _rank_by_length(
    pieces: DataFrame, key: Sequence[str], length_counts: Mapping[int, int]
) -> DataFrame:
    """Rank stored pieces within each length, sharding to avoid skew since full pieces may be most of the corpus.

    Hot keys are salted by their row index in the file, which is stable across task retries.
    """
    shard_size = min(
        max(sum(length_counts.values()) / TARGET_SHARDS, MIN_SHARD_PIECES),
        MAX_SHARD_PIECES,
    )
    shard_counts = (
        (length, math.ceil(n / shard_size)) for length, n in length_counts.items()
    )
    shard_counts_df = create_local_df(
        pieces.sparkSession, shard_counts, "length bigint, n_shards bigint"
    )
    salt = F.pmod(
        F.hash(pieces.metadataColumn("_metadata")["row_index"]),
        HotKeys.of(pieces, key).lanes(),
    )
    hashed_df = pieces.select(
        "length", F.xxhash64(*key, salt).alias("draw"), F.struct("*").alias("row")
    )
    sharded_df = hashed_df.join(F.broadcast(shard_counts_df), "length").withColumn(
        "shard", F.pmod("draw", "n_shards")
    )
    shard_sizes_df = sharded_df.groupBy("length", "shard").count()
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    numbered_df = sharded_df.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("draw")),
    )
    joined_df = numbered_df.join(
        shard_sizes_df.select("length", "shard", shard_offset.alias("before")).hint(
            "merge"
        ),
        ["length", "shard"],
    )
    return joined_df.select(
        "length", (F.col("before") + F.col("number") - 1).alias("rank"), "row"
    )
