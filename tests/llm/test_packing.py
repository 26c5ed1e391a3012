import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.llm.best_fit import best_fit_decreasing
from fitloom.llm.packing import assemble_sequences, pack_best_fit, tokenize_pieces
from fitloom.llm.tokenizing import DEFAULT_TOKENIZER, load_tokenizer, make_text_encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_best_fit_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def assert_packed_by_best_fit(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    assert sorted(sequences) == list(range(len(sequences)))
    assert sorted(map(sum, sequences.values())) == reference_best_fit_fills(
        [piece.length for piece in pieces], capacity
    )


def expected_pieces(rows, capacity, eos_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        pieces = np.split(
            ids, range(len(ids) % capacity or capacity, len(ids), capacity)
        )
        for piece_index, (start, piece) in enumerate(
            zip(accumulate(map(len, pieces), initial=0), pieces)
        ):
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(20, 33))
def test_histogram_packing_plan_matches_per_item_reference(lengths, capacity):
    fills, placed_counts = Counter(), Counter()
    for run in best_fit_decreasing(Counter(lengths), capacity):
        assert (
            run.first_rank == placed_counts[run.length]
            and run.filled == fills[run.first_bin]
        )
        placed_counts[run.length] = run.end_rank
        for i in range(run.end_rank - run.first_rank):
            fills[run.first_bin + i // run.per_bin] += run.length
    assert placed_counts == Counter(lengths) and sorted(
        fills.values()
    ) == reference_best_fit_fills(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            list(
                best_fit_decreasing(
                    {length: rng.randrange(10**9) for length in range(1, 1025)}, 1024
                )
            )
        )
        < 20_000
    )


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        list(best_fit_decreasing({length: 1}, 8))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*"    \n\t'sa1.é語😀\x1c\x85\xa0 ", "<|endoftext|>", "the"]
    texts = [
        "",
        " " * 1_100_000,
        *("".join(rng.choices(fragments, k=30)) for _ in range(2000)),
    ]
    reference = Tokenizer.from_file(tokenizer_path(name))
    encode = make_text_encoder(*load_tokenizer(tokenizer_path(name)))
    encoded = [
        ids
        for batch in (texts[:1000], texts[1000:])
        for ids in encode(pa.array(batch)).to_pylist()
    ]
    assert encoded == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packs_every_token_once_regardless_of_partitioning(spark, many_tasks):
    rng = random.Random(0)
    sizes = [20_000, *rng.choices(range(10, 60), k=200)]
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(prose(rng, size) for size in sizes),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    pieces = tokenize_pieces(documents(spark, rows), 64, 2)
    packed = pack_best_fit(pieces, 64)
    packed_rows = packed.collect()
    assert_rows([row[:5] for row in packed_rows], expected_pieces(rows, 64))
    assert_packed_by_best_fit(packed_rows, 64)
    assert_rows(pack_best_fit(packed.repartition(5), 64), packed_rows)
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        for row in packed_rows
    )


def test_skewed_duplicate_pieces_are_spread_across_tasks(spark, many_tasks):
    rows = [
        (i if i % 3 == 0 else -1, 0, 1 + i % 10 if i % 3 == 0 else 4)
        for i in range(9000)
    ]
    pieces = documents(spark, rows, "doc_id bigint, piece int, size bigint").withColumn(
        "length", F.col("size")
    )
    packed = pack_best_fit(pieces, 10)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    packed_rows = packed.withColumn("task", F.spark_partition_id()).collect()
    assert_packed_by_best_fit(packed_rows, 10)
    rows_per_task = Counter(row.task for row in packed_rows if row.doc_id == -1)
    assert rows_per_task.total() == 6000 and max(rows_per_task.values()) < 3000


def test_interleaving_places_duplicates_nearby_at_chance_rate(spark):
    pieces = spark.range(40_000).select(
        "id", (F.col("id") % 20_000).alias("doc_id"), F.lit(8).alias("length")
    )
    packed = pack_best_fit(pieces, 8, ["id"], interleave=True).toPandas()
    sequence_ids = packed.groupby("doc_id").sequence_id
    assert sorted(packed.sequence_id) == list(range(40_000))
    assert (sequence_ids.max() - sequence_ids.min() <= 400).mean() == pytest.approx(
        2 * 400 / 40_000, rel=0.2
    )
