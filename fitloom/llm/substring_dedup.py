"""Substring deduplication: remove passages that occur earlier in the corpus, using content-defined chunking.

The unit of deduplication is the shortest run of consecutive chunks that meets the minimum length, so text is removed
only if it occurred earlier as a contiguous passage. Only digests and offsets are compared. The first document for each
digest is found with map-side partial aggregation, so a passage shared by all documents does not cause a skewed task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import let, empty_if_null
from fitloom.llm.corpus import select_texts_without_id, select_texts_with_id
from fitloom.llm.gear_chunks import find_chunk_bounds, split_words
from fitloom.llm.text_arrays import (
    Texts,
    sizes_to_bounds,
    map_texts,
    splitmix64,
    group_ids,
    positions_in_group,
    is_duplicate,
    group_sums,
)
from fitloom.operators.joins import HotKeys, lookup_join, checkpoint_and_check_size
from fitloom.storage import store

RUN_SCHEMA = (
    "doc_id bigint, first_word int, n_words int, start int, n_bytes int, digest bigint"
)


def find_repeated_spans(
    texts: DataFrame, min_words: int = 24, radius: int = 3
) -> DataFrame:
    """Return the spans covered by duplicate runs of at least ``min_words`` words.

    A run is a duplicate if it occurs earlier in the corpus, ordered by ``doc_id`` and then by position. Each ``span``
    of a ``doc_id`` has ``start`` and ``end`` byte offsets and ``n_words``. Runs are compared by a 64-bit digest of
    their words, ignoring the whitespace between them. Matches consist of whole chunks, which average
    ``2 * radius + 1`` words, or of whole lines. A duplicate with identical lines is therefore matched in full;
    otherwise about eight words are missed at each end. The defaults detect duplicates of 50 words or more. IDs must
    be unique.
    """
    runs = store(
        map_texts(
            texts, lambda batch: _build_run_rows(batch, min_words, radius), RUN_SCHEMA
        )
    )
    local_duplicates = runs.filter(F.col("digest").isNull())
    candidates = runs.dropna(subset="digest")
    first_occurrences = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    duplicate_digests, is_small = checkpoint_and_check_size(
        first_occurrences.filter(F.col("n") > 1)
    )
    hot_keys = None if is_small else HotKeys.of(duplicate_digests, ["digest"], "n")
    joined = lookup_join(
        candidates,
        duplicate_digests.drop("n"),
        "digest",
        small=is_small,
        hot=hot_keys,
        spread_by="doc_id",
    )
    duplicates = local_duplicates.union(
        joined.filter(F.col("doc_id") > F.col("first_id")).drop("first_id")
    )

    first_word = F.col("first_word")
    end_word = F.col("first_word") + F.col("n_words")
    doc_window = Window.partitionBy("doc_id").orderBy(first_word)
    is_span_start = first_word > F.max(end_word).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = duplicates.withColumn("opens", is_span_start).withColumn(
        "span", F.count_if("opens").over(doc_window)
    )
    return spans.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("n_bytes")).alias("end"),
        (F.max(end_word) - F.min(first_word)).alias("n_words"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 24, radius: int = 3
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` and return ``doc_id``, ``text`` and removal statistics.

    ``removed_spans`` lists the removed byte ranges of the original text; ``n_removed_words`` and ``n_removed_chars``
    are their totals. The first occurrence of a passage and the whitespace around a span are preserved. Null text is
    returned as an empty string, and very long texts are chunked without truncation. Rows are deduplicated by ID, and
    rows without an ID keep their full text. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts_with_id(docs)
    removals = (
        find_repeated_spans(texts, min_words, radius)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum("n_words").alias("n_words"),
        )
    )
    deduped_text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        _remove_spans(F.col("text"), F.col("spans"))
    )
    with_spans = texts.join(removals, "doc_id", "left").unionByName(
        select_texts_without_id(docs), allowMissingColumns=True
    )
    return with_spans.withColumn("remainder", deduped_text).select(
        "doc_id",
        F.col("remainder").alias("text"),
        F.zeroifnull("n_words").alias("n_removed_words"),
        (F.length("text") - F.length("remainder"))
        .cast("long")
        .alias("n_removed_chars"),
        empty_if_null("spans").alias("removed_spans"),
    )


def _build_run_rows(batch: pa.RecordBatch, min_words: int, radius: int) -> list:
    """Build one row per run of chunks or lines. The digest is null if the run occurs earlier in the same batch."""
    batch = batch.sort_by("doc_id")
    texts = Texts.of(batch["text"])
    words = split_words(texts)
    hashes = texts.hashes(words)
    text_ids = group_ids(words.bounds)
    line_bounds = np.unique(
        np.append(0, np.searchsorted(words.starts, texts.lines().ends))
    )
    runs_by_kind = []
    for kind, bounds in enumerate(
        [find_chunk_bounds(texts, words, radius), line_bounds]
    ):
        first, end = _shortest_runs(bounds, text_ids[bounds[:-1]], min_words)
        run_bounds = sizes_to_bounds(end - first)
        digests = _digests(
            _digests(hashes + kind, bounds)[
                first[group_ids(run_bounds)] + positions_in_group(run_bounds)
            ],
            run_bounds,
        )
        runs_by_kind.append((bounds[first], bounds[end], digests))
    first, end, digests = map(np.concatenate, zip(*runs_by_kind))
    doc_idx = text_ids[first]
    start = words.starts[first]
    span_columns = (
        first - words.bounds[doc_idx],
        end - first,
        start - texts.offsets[doc_idx],
        words.ends[end - 1] - start,
    )
    masked_digests = pa.array(digests.view(np.int64), mask=is_duplicate(digests))
    return [
        batch["doc_id"].take(doc_idx),
        *(values.astype(np.int32) for values in span_columns),
        masked_digests,
    ]


def _shortest_runs(
    bounds: np.ndarray, text_ids: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest runs of at least ``min_words`` words that start or end at each segment (chunk or line).

    Return their start and exclusive end segment indices.
    """
    segments = np.arange(len(bounds) - 1)
    first = np.append(
        segments, np.searchsorted(bounds, bounds[1:] - min_words, "right") - 1
    )
    end = np.append(np.searchsorted(bounds, bounds[:-1] + min_words), segments + 1)
    padded_ids = np.pad(text_ids, 1, constant_values=-1)
    within_text = padded_ids[first + 1] == padded_ids[end]
    runs = np.sort(first[within_text] * len(bounds) + end[within_text])
    return np.divmod(runs[np.diff(runs, prepend=-1) > 0], len(bounds))


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each group."""
    return group_sums(
        splitmix64(splitmix64(hashes) + positions_in_group(bounds).astype(np.uint64)),
        bounds,
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.concat_ws("", let(text.cast("binary"), extract_gaps))
