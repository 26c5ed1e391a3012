"""Build an inverted index of segments and their one-deletion neighbourhoods, and plan each set's cheapest probes.

Documents are processed in shards of bounded size. A shard requests posting list lengths once per distinct signature,
which limits skew: no task receives more than one record per signature and shard.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import truncating_div
from fitloom.llm.buckets import (
    compute_num_buckets,
    group_by_partition_id,
    gather_from_buckets,
    map_groups,
    build_arrow_table,
    scatter_to_buckets,
)
from fitloom.llm.jaccard.segments import Segments, JaccardSimilarity
from fitloom.llm.jaccard.shingles import hashed_shingles
from fitloom.llm.text_arrays import (
    GOLDEN,
    sizes_to_bounds,
    to_list_array,
    group_ids,
    positions_in_group,
    run_bounds,
    group_sums,
)
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_prefix_sums
from fitloom.session import get_shuffle_partitions
from fitloom.storage import store

MIN_SHARD_SHINGLES = 5_000
MAX_SHARD_SHINGLES = 200_000
ENTRIES_PER_SHINGLE = 2.5
POSTING_LISTS_SCHEMA = (
    "signatures binary, n_whole binary, n_deleted binary, first_ids binary"
)
BAND_ENTRY_SCHEMA = """doc_id bigint, text string, copies bigint, n_shingles bigint, band bigint, at_home boolean,
    leader bigint, probes array<bigint>, postings array<bigint>"""
NO_ID = np.iinfo(np.int64).max
MAX_COST = 2**32 - 1


class Lists(NamedTuple):
    """Posting list statistics per signature.

    ``n_whole`` counts the segments with that exact signature, ``n_deleted`` counts those that have it after one
    deletion, and ``first_ids`` holds the smallest id of a document with the exact signature.
    """

    signatures: np.ndarray
    n_whole: np.ndarray
    n_deleted: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def received(cls, rows: pa.Table) -> "Lists":
        """Deserialize rows of :data:`POSTING_LISTS_SCHEMA`."""
        dtypes = (np.uint64, np.uint32, np.uint32, np.int64)
        return cls(
            *(
                gather_from_buckets(rows[name], dtype)[0]
                for name, dtype in zip(cls._fields, dtypes)
            )
        )

    def merged(self) -> tuple["Lists", np.ndarray]:
        """Aggregate by signature, returning the result and the index of each input record in it."""
        encoded = pa.array(self.signatures).dictionary_encode()
        indices = encoded.indices.to_numpy()
        first_ids = np.full(len(encoded.dictionary), NO_ID)
        np.minimum.at(first_ids, indices, self.first_ids)
        counts = (
            np.minimum(np.bincount(indices, n), MAX_COST).astype(np.uint32)
            for n in self[1:3]
        )
        return Lists(encoded.dictionary.to_numpy(), *counts, first_ids), indices

    def of(self, signatures: np.ndarray) -> "Lists":
        """Look up the given signatures, returning zeros for those that are missing."""
        indices = (
            pc.index_in(pa.array(signatures), pa.array(self.signatures))
            .fill_null(-1)
            .to_numpy()
        )
        return Lists(
            signatures,
            *(np.append(column, 0).astype(np.int64)[indices] for column in self[1:]),
        )


def plan_probes(
    texts: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return one :data:`BAND_ENTRY_SCHEMA` row for each band entry of ``sets`` that has a candidate match.

    If two documents are linked, the ``probes`` of each share a key with the ``postings`` of the other. ``leader`` is
    the document that most often comes first in an entry's posting lists; near duplicates tend to share a leader.
    """
    sets = store(sets.select("doc_id", "copies", "n_shingles", "min_hash"))
    n_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shard_size = min(
        max(n_shingles // get_shuffle_partitions(sets), MIN_SHARD_SHINGLES),
        MAX_SHARD_SHINGLES,
    )
    # Ordering by MinHash puts most near duplicates in the same shard, where their index records are merged.
    ordered = with_prefix_sums(sets, ["min_hash", "doc_id"], ["n_shingles"])
    shard = truncating_div(F.col("n_shingles_before"), shard_size).cast("int")
    docs = store(
        lookup_join(
            texts,
            ordered.select("doc_id", "copies", "n_shingles", shard.alias("shard")),
            "doc_id",
        )
    )

    index_shard = partial(
        _index_shard,
        similarity,
        compute_num_buckets(docs, ENTRIES_PER_SHINGLE * n_shingles),
    )
    shard_stats = map_groups(
        docs, "shard", index_shard, f"shard int, bucket int, {POSTING_LISTS_SCHEMA}"
    )
    global_stats = map_groups(
        shard_stats,
        "bucket",
        _aggregate_posting_lists,
        f"shard int, {POSTING_LISTS_SCHEMA}",
    )
    cogrouped = group_by_partition_id(docs, "shard").cogroup(
        group_by_partition_id(global_stats, "shard")
    )
    return cogrouped.applyInArrow(
        lambda shard_docs, stats: _build_band_entries(similarity, shard_docs, stats),
        BAND_ENTRY_SCHEMA,
    )


def allocate_probes(
    exact_costs: np.ndarray,
    near_costs: np.ndarray,
    bounds: np.ndarray,
    demand: np.ndarray,
) -> np.ndarray:
    """Greedily assign each segment a probe level of 0, 1 or 2, cheapest step first, to meet each entry's ``demand``."""
    step_costs = np.minimum(
        np.column_stack([exact_costs, np.maximum(exact_costs, near_costs)]), MAX_COST
    ).ravel()
    entry_ids = group_ids(2 * bounds)
    order = np.argsort(entry_ids * (MAX_COST + 1) + step_costs, kind="stable")
    return np.bincount(
        order[positions_in_group(2 * bounds) < demand[entry_ids]] // 2,
        minlength=len(exact_costs),
    )


def _segment_documents(
    similarity: JaccardSimilarity, docs: pa.Table
) -> tuple[Segments, np.ndarray]:
    segments = similarity.cut(
        hashed_shingles(docs["text"].combine_chunks(), similarity.width)
    )
    return segments, docs["doc_id"].to_numpy()[segments.owner]


def _index_shard(similarity: JaccardSimilarity, n_buckets: int, docs: pa.Table) -> list:
    segments, doc_ids = _segment_documents(similarity, docs)
    signatures = np.append(segments.signatures, segments.deletions())
    is_exact = np.arange(len(signatures)) < len(segments.signatures)
    signature_doc_ids = np.append(
        np.repeat(doc_ids, np.diff(segments.bounds)),
        np.full(len(segments.terms), NO_ID),
    )
    stats, _ = Lists(signatures, is_exact, ~is_exact, signature_doc_ids).merged()
    columns = scatter_to_buckets((stats.signatures >> 32) % n_buckets, *stats)
    return [pa.repeat(docs["shard"][0], len(columns[0])), *columns]


def _aggregate_posting_lists(questions: pa.Table) -> list:
    """Return global statistics for each shard's signatures, omitting those that cannot produce a candidate pair."""
    totals, indices = Lists.received(questions).merged()
    shards = np.repeat(
        questions["shard"].to_numpy(),
        gather_from_buckets(questions["signatures"], np.uint64)[1],
    )
    has_match = (
        (totals.n_whole > 1) | ((totals.n_whole > 0) & (totals.n_deleted > 0))
    )[indices]
    return scatter_to_buckets(
        shards[has_match], *(column[indices[has_match]] for column in totals)
    )


def _build_band_entries(
    similarity: JaccardSimilarity, docs: pa.Table, global_stats: pa.Table
) -> pa.Table:
    segments, doc_ids = _segment_documents(similarity, docs)
    stats = Lists.received(global_stats)
    member_bounds = sizes_to_bounds(segments.sizes)
    exact = stats.of(segments.signatures)
    deletions = stats.of(segments.deletions())
    entry_ids = group_ids(segments.bounds)
    segment_ids = group_ids(member_bounds)
    n_exact_matches = np.maximum(exact.n_whole - 1, 0)
    levels = allocate_probes(
        n_exact_matches,
        exact.n_deleted + group_sums(deletions.n_whole, member_bounds),
        segments.bounds,
        segments.demand,
    )

    # XOR with GOLDEN gives the one-deletion posting list of a signature a different key from its exact posting list.
    probes = _group_keys_by_entry(
        len(doc_ids),
        (entry_ids, exact.signatures, (levels > 0) & (n_exact_matches > 0)),
        (entry_ids, exact.signatures ^ GOLDEN, (levels > 1) & (exact.n_deleted > 0)),
        (
            entry_ids[segment_ids],
            deletions.signatures,
            (levels[segment_ids] > 1) & (deletions.n_whole > 0),
        ),
    )
    postings = _group_keys_by_entry(
        len(doc_ids),
        (entry_ids, exact.signatures, exact.n_whole > 0),
        (entry_ids[segment_ids], deletions.signatures ^ GOLDEN, deletions.n_whole > 0),
    )
    is_vote = (n_exact_matches > 0) & (segments.sizes > 0)
    leaders = _majority_votes(doc_ids, entry_ids[is_vote], exact.first_ids[is_vote])
    entry_docs = docs.select(["doc_id", "text", "copies", "n_shingles"]).take(
        segments.owner
    )
    table = build_arrow_table(
        [
            *entry_docs.columns,
            segments.band,
            segments.at_home,
            leaders,
            probes,
            postings,
        ],
        BAND_ENTRY_SCHEMA,
    )
    return table.filter(probes.value_lengths().to_numpy() > 0)


def _group_keys_by_entry(
    n_entries: int, *parts: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> pa.ListArray:
    entry_ids = np.concatenate([ids[mask] for ids, _, mask in parts])
    keys = np.concatenate([key[mask] for _, key, mask in parts]).view(np.int64)
    return to_list_array(
        keys[np.argsort(entry_ids, kind="stable")],
        sizes_to_bounds(np.bincount(entry_ids, minlength=n_entries)),
    )


def _majority_votes(
    defaults: np.ndarray, entry_ids: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Return each entry's most frequent vote (the smallest on ties), or its default if it has no votes."""
    order = np.lexsort((votes, entry_ids))
    runs = run_bounds(entry_ids[order], votes[order])
    first_indices = order[runs[:-1]]
    ranked = first_indices[np.lexsort((-np.diff(runs), entry_ids[first_indices]))]
    winners = ranked[run_bounds(entry_ids[ranked])[:-1]]
    result = defaults.copy()
    result[entry_ids[winners]] = votes[winners]
    return result
