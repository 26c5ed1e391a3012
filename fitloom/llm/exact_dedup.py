"""Exact deduplication against a minimal perfect hash of previously seen digests.

Every document is looked up in the history's index. On a match, its text is compared byte by byte with that of the
canonical document (``winner``), so hash collisions cannot affect the result. Documents that have no match, or fail the
comparison, are grouped using a separate index.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.corpus import (
    select_texts_without_id,
    select_texts_with_id,
    deduplicate_by_id,
    filter_by_ids,
    exclude_by_ids,
)
from fitloom.llm.digest_index import DigestIndex
from fitloom.operators.joins import HotKeys, lookup_join
from fitloom.storage import store

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class History:
    """Previously accepted documents and the index of their digests."""

    docs: DataFrame
    index: DigestIndex

    @classmethod
    def of(
        cls, docs: DataFrame, path: str | None = None, digest: DigestFunction = sha256
    ) -> "History":
        """Index ``docs``. An index written to ``path`` can be reloaded with :meth:`DigestIndex.load`."""
        return cls(
            docs, DigestIndex.build(_digests(select_texts_with_id(docs), digest), path)
        )


def find_exact_duplicates(
    docs: DataFrame, history: History | None = None, digest: DigestFunction = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Texts are duplicates if they are byte-identical, with null treated as empty. ``keep_id`` is the canonical id from
    ``history`` if it contains the text, and otherwise the largest id with that text. ``group_size`` counts the
    identical texts in ``docs``. An id must refer to the same text in both tables. Duplicate ids count once, a row with
    a null id is kept as its own group, other columns are ignored, and empty input gives empty output. Texts are hashed
    and compared in full, regardless of length.
    """
    texts = select_texts_with_id(docs)
    pending_df = store(_digests(texts, digest))
    resolved_dfs = []
    if history:
        matched_df, pending_df = _verify_duplicates(
            pending_df, texts, history.index, select_texts_with_id(history.docs)
        )
        resolved_dfs.append(matched_df)
    # Each iteration resolves at least one text per digest, so only hash collisions need another pass.
    while not resolved_dfs or not pending_df.isEmpty():
        matched_df, pending_df = _verify_duplicates(
            pending_df, texts, DigestIndex.build(pending_df)
        )
        resolved_dfs.append(matched_df)
    matched_df = reduce(DataFrame.unionByName, resolved_dfs).withColumnRenamed(
        "winner", "keep_id"
    )
    group_sizes = (
        matched_df.groupBy("keep_id")
        .agg(F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    joined_df = lookup_join(
        matched_df, group_sizes, "keep_id", "left", small=False, spread_by="doc_id"
    )
    return joined_df.unionByName(
        _digests(select_texts_without_id(docs), digest), allowMissingColumns=True
    ).select(
        "doc_id",
        "keep_id",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.equal_null("doc_id", "keep_id").alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, one per id, with all columns. Null-id rows are kept."""
    return exclude_by_ids(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, history).filter(~F.col("kept")),
    )


def _digests(texts: DataFrame, digest: DigestFunction) -> DataFrame:
    return texts.select("doc_id", digest(F.col("text")).alias("digest"))


def _verify_duplicates(
    digests: DataFrame,
    texts: DataFrame,
    index: DigestIndex,
    indexed_texts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose text matches their canonical document and those that remain unmatched.

    Only the texts of candidate duplicates and their canonical documents are read.
    """
    lookup_results = store(index.look_up(digests))
    candidates = lookup_results.filter(F.col("winner") != F.col("doc_id")).select(
        "doc_id", "winner"
    )
    canonical_ids = candidates.select(F.col("winner").alias("doc_id")).distinct()
    if indexed_texts is None:
        texts = indexed_texts = store(
            filter_by_ids(texts, candidates.select("doc_id").union(canonical_ids))
        )
    canonical_texts = filter_by_ids(indexed_texts, canonical_ids).toDF(
        "winner", "original"
    )
    pairs = lookup_join(
        lookup_join(texts, candidates, "doc_id"),
        canonical_texts,
        "winner",
        "left",
        small=False,
        hot=HotKeys.of(candidates, ["winner"]),
        spread_by="doc_id",
    )
    mismatched_ids = store(
        pairs.filter(~F.col("text").eqNullSafe(F.col("original"))).select("doc_id")
    )
    matched_df = lookup_results.dropna(subset="winner")
    unmatched_df = lookup_results.filter(F.col("winner").isNull())
    if not mismatched_ids.isEmpty():
        matched_df, unmatched_df = exclude_by_ids(
            matched_df, mismatched_ids
        ), unmatched_df.union(filter_by_ids(matched_df, mismatched_ids))
    return matched_df, unmatched_df.drop("winner")
