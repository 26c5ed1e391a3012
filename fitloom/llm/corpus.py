"""Shared helpers for document and label tables."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.draws import Draws
from fitloom.operators.joins import lookup_join
from fitloom.storage import store

# A text that uses more than this fraction of the sample's size budget would displace other texts or skew the sample.
MAX_SAMPLE_FRACTION = 0.01


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by the empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with one row per ``doc_id``.

    Among rows that share a ``doc_id``, the one with the lexicographically greatest text is kept. All rows with a null
    id are kept. They cannot be referenced, so operators exclude them from comparisons and pass them through unchanged.
    """
    duplicate_ids = (
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("n"))
        .filter(F.col("n") > 1)
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    deduped_df = (
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), text_or_empty()).alias("row"))
    )
    return exclude_by_ids(docs, duplicate_ids).union(deduped_df.select("row.*"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and non-null ``text`` for rows that have an id, deduplicated by id."""
    return deduplicate_by_id(
        select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    )


def select_texts_without_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and non-null ``text`` for rows with a null id."""
    return select_id_and_text(docs).filter(F.col("doc_id").isNull())


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, which must be distinct."""
    return _filter_by_id(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``, which must be distinct."""
    return _filter_by_id(docs, ids, "left_anti")


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping other values and ids with conflicting labels."""
    valid_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label in (0, 1)")
    )
    bounds = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return bounds.filter(F.col("label") == F.col("highest")).drop("highest")


def sample_documents(
    docs: DataFrame, eligible: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Sample at most ``max_documents`` rows of ``eligible`` by id, adding their ``text`` and random ``draw``.

    ``eligible`` has one narrow row per ``doc_id``. The sampled ids are broadcast, so only their texts are shuffled.
    """
    candidates = docs.select("doc_id").join(eligible, "doc_id").distinct()
    # Pre-filter so that the total number of rows sent to the final top-k stays close to the sample size.
    fraction = (2 * max_documents + 100) / max(candidates.count(), 1)
    prefiltered_df = candidates.withColumn(
        "draw", Draws(seed, "doc_id").uniform("sample")
    ).filter(F.col("draw") < fraction)
    sampled_df = prefiltered_df.orderBy("draw", "doc_id").limit(max_documents)
    joined_df = select_id_and_text(docs).join(F.broadcast(sampled_df), "doc_id")
    return joined_df.groupBy(*sampled_df.columns).agg(F.max("text").alias("text"))


def collect_sample(
    sample: DataFrame, max_bytes: int, max_lines: float = math.inf
) -> pa.Table:
    """Collect the output of :func:`sample_documents` in ``draw`` order, skipping texts over the remaining budget.

    Oversized texts are also skipped, unless they are the majority of the sample. Raises ``ValueError`` if the sample is
    not empty but no text fits.
    """
    size_cols = {
        "n_bytes": F.octet_length("text"),
        "n_lines": F.regexp_count("text", F.lit("\n")) + 1,
    }
    stored_df = store(sample.withColumns(size_cols))
    candidates = sorted(stored_df.select("draw", "doc_id", *size_cols).collect())
    fractions = np.reshape([row[2:] for row in candidates], (-1, 2)) / [
        max_bytes,
        max_lines,
    ]
    is_oversized = fractions.max(axis=1) > MAX_SAMPLE_FRACTION
    budget = np.ones(2)
    selected_ids = []
    for row, fraction, is_skipped in zip(
        candidates,
        fractions,
        is_oversized & (2 * is_oversized.sum() <= len(candidates)),
    ):
        if not is_skipped and (fraction <= budget).all():
            budget -= fraction
            selected_ids.append([row.doc_id])
    if candidates and not selected_ids:
        raise ValueError(
            f"None of {len(candidates)} sampled texts fits into {max_bytes} bytes and {max_lines} lines."
        )
    ids_df = create_local_df(sample.sparkSession, selected_ids, "doc_id bigint")
    table = lookup_join(stored_df, ids_df, "doc_id", "left_semi", small=True).toArrow()
    return table.sort_by([("draw", "ascending"), ("doc_id", "ascending")])


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    # Wrap the columns in a struct to avoid name collisions with columns that the join adds.
    wrapped_df = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(wrapped_df, ids.select("doc_id"), "doc_id", how).select("row.*")
