"""Full-corpus passes that summarize every shingle set and count the segments it shares with other sets.

A set with enough unshared segments can meet its probe demand without finding any candidate, so it has no similar set.
This holds for most documents, which therefore cost only a few bytes of shuffle per segment and are never indexed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.buckets import (
    compute_num_buckets,
    gather_from_buckets,
    map_groups,
    scatter_to_buckets,
)
from fitloom.llm.jaccard.segments import JaccardSimilarity
from fitloom.llm.jaccard.shingles import hashed_shingles
from fitloom.llm.text_arrays import (
    to_binary_array,
    map_texts,
    splitmix64,
    group_ids,
    is_duplicate,
    group_sums,
)

SUMMARY_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, min_hash bigint, home_slack int, away_slack int"
SEGMENT_SIGNATURE_SCHEMA = "bucket int, marks binary, doc_ids binary"
SHARED_COUNTS_SCHEMA = "doc_id bigint, home bigint, away bigint"
SEGMENTS_PER_SHINGLE = 0.75
# Each fingerprint in ``marks`` packs 31 bits of a signature with the entry's ``at_home`` flag in the lowest bit.
# Collisions only cause false positives, which pass on to the next step. This sentinel, with either value of the flag,
# represents a segment already known to be shared.
KNOWN_SHARED = 0


def summarize_sets(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each document's shingle count, 128-bit set digest, minimum shingle hash and slack per band entry.

    The slack is the number of segments that a band entry can skip when probing.
    """
    return map_texts(texts, partial(_summarize_batch, similarity), SUMMARY_SCHEMA)


def filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the ``sets`` (summaries with a ``copies`` count) that have more shared segments than their slack."""
    n_shingles = sets.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    n_buckets = compute_num_buckets(texts, SEGMENTS_PER_SHINGLE * n_shingles)
    fingerprints = map_texts(
        texts,
        partial(_bucket_segment_signatures, similarity, n_buckets),
        SEGMENT_SIGNATURE_SCHEMA,
    )
    shared_by_doc = map_groups(
        fingerprints, "bucket", _count_shared_segments, SHARED_COUNTS_SCHEMA
    ).groupBy("doc_id")
    sets_with_counts = sets.join(
        shared_by_doc.agg(F.sum("home").alias("home"), F.sum("away").alias("away")),
        "doc_id",
    )
    return sets_with_counts.filter("home > home_slack or away > away_slack").select(
        sets.columns
    )


def _summarize_batch(similarity: JaccardSimilarity, batch: pa.RecordBatch) -> list:
    sets = hashed_shingles(batch["text"], similarity.width)
    segments = similarity.cut(sets)
    slack = np.zeros((2, len(batch)), np.int32)
    slack[1 - segments.at_home, segments.owner] = (
        np.diff(segments.bounds) - segments.demand
    )
    digests = np.column_stack(
        [
            group_sums(sets.members, sets.bounds),
            group_sums(splitmix64(sets.members), sets.bounds),
        ]
    ).ravel()
    min_hashes = np.append(sets.members, np.uint64(0))[sets.bounds[:-1]].view(np.int64)
    digest_bounds = 2 * np.arange(len(batch) + 1)
    return [
        batch["doc_id"],
        np.diff(sets.bounds),
        to_binary_array(digests, digest_bounds),
        min_hashes,
        *slack,
    ]


def _bucket_segment_signatures(
    similarity: JaccardSimilarity, n_buckets: int, batch: pa.RecordBatch
) -> list:
    """Bucket segments by signature, emitting each signature at most twice per batch to limit skew."""
    segments = similarity.cut(hashed_shingles(batch["text"], similarity.width))
    entry_ids = group_ids(segments.bounds)
    doc_ids = batch["doc_id"].to_numpy()[segments.owner][entry_ids]
    non_empty = np.flatnonzero(segments.sizes)
    duplicates = non_empty[is_duplicate(segments.signatures[non_empty])]
    is_known_shared = segments.sizes == 0
    is_known_shared[duplicates[is_duplicate(segments.signatures[duplicates])]] = True
    fingerprints = (
        np.where(
            is_known_shared, KNOWN_SHARED, segments.signatures.astype(np.uint32) << 1
        )
        | segments.at_home[entry_ids]
    )
    buckets = (
        np.where(
            is_known_shared, splitmix64(doc_ids.view(np.uint64)), segments.signatures
        )
        >> 32
    ) % n_buckets
    return scatter_to_buckets(buckets, fingerprints, doc_ids)


def _count_shared_segments(rows: pa.Table) -> list:
    fingerprints = gather_from_buckets(rows["marks"], np.uint32)[0]
    doc_ids = gather_from_buckets(rows["doc_ids"], np.int64)[0]
    codes = pa.array(fingerprints >> 1).dictionary_encode().indices.to_numpy()
    is_shared = (np.bincount(codes)[codes] > 1) | (fingerprints >> 1 == KNOWN_SHARED)
    unique_doc_ids, indices = np.unique(doc_ids[is_shared], return_inverse=True)
    away_counts, home_counts = (
        np.bincount(
            2 * indices + (fingerprints[is_shared] & 1),
            minlength=2 * len(unique_doc_ids),
        )
        .reshape(-1, 2)
        .T
    )
    return [unique_doc_ids, home_counts, away_counts]
