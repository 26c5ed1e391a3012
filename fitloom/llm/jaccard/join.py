"""Near-duplicate detection using the connected components of the exact similarity graph."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.components import connected_components
from fitloom.llm.corpus import (
    select_texts_without_id,
    select_texts_with_id,
    deduplicate_by_id,
    exclude_by_ids,
)
from fitloom.llm.jaccard.probing import plan_probes
from fitloom.llm.jaccard.screening import summarize_sets, filter_candidate_sets
from fitloom.llm.jaccard.segments import JaccardSimilarity
from fitloom.llm.jaccard.verification import DOCUMENTS_PER_CELL, verify_links
from fitloom.operators.joins import lookup_join
from fitloom.storage import store


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    cell_documents: int = DOCUMENTS_PER_CELL,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard index of their shingle sets is greater than or equal to ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other documents that
    are linked directly. A null, empty or blank text has no shingles and no links. Duplicate ids count once, a row
    with a null id has no links and no component, other columns are ignored, and empty input gives empty output. Very
    long texts are shingled in full by a single task.

    ``cell_documents`` sets how many near duplicates one task compares at a time; it does not affect the result.
    """
    similarity = JaccardSimilarity(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    texts = select_texts_with_id(docs)
    summaries = store(summarize_sets(texts, similarity))
    identical_groups = summaries.filter(F.col("n_shingles") > 0).groupBy(
        summaries.drop("doc_id").columns
    )
    distinct_sets = store(
        identical_groups.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )

    band_entries = plan_probes(
        texts, filter_candidate_sets(texts, distinct_sets, similarity), similarity
    )
    links = store(verify_links(band_entries, similarity, cell_documents))
    roots = connected_components(links.select("doc_id", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    set_components = (
        distinct_sets.join(degrees, "doc_id", "left")
        .join(roots, "doc_id", "left")
        .select(
            "digest",
            F.coalesce("root", "doc_id").alias("root"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    doc_components = lookup_join(
        summaries,
        set_components.filter("n_links > 0"),
        "digest",
        "left",
        small=False,
        spread_by="doc_id",
    )
    return doc_components.unionByName(
        summarize_sets(select_texts_without_id(docs), similarity),
        allowMissingColumns=True,
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, with all columns. Rows with a null id are kept."""
    components = find_near_duplicates(docs, threshold, shingle_words)
    return exclude_by_ids(
        deduplicate_by_id(docs),
        components.filter(F.col("doc_id") != F.col("component_id")),
    )
