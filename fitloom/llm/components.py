"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The edge count never grows, the number of iterations is polylogarithmic even for a long chain, and a node's
neighbours are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.joins import lookup_join
from fitloom.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes have no row of their own in the output.
    """
    src_col, dst_col = edges.columns
    star_edges = _saved(
        edges.select(F.greatest(src_col, dst_col), F.least(src_col, dst_col))
    )
    while not _is_star_forest(star_edges):
        star_edges = _large_star_step(star_edges)
        if _is_star_forest(star_edges):
            break
        star_edges = _small_star_step(star_edges)
    return star_edges


def _saved(edges: DataFrame) -> DataFrame:
    return store(
        edges.toDF("node", "root").filter(F.col("node") != F.col("root")).distinct()
    )


def _with_min_neighbour(edges: DataFrame, join_key: str, salt_col: str) -> DataFrame:
    """Add ``lowest``, the minimum neighbour of the ``join_key`` endpoint, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")
    return lookup_join(
        edges, min_neighbours, join_key, "left", small=False, spread_by=salt_col
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    return _saved(
        _with_min_neighbour(edges, "root", "node").select(
            "node", F.coalesce("lowest", "root")
        )
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _saved(
        _with_min_neighbour(edges, "node", "root").select(relinked_node, "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(1), "root", F.lit(0)).alias("id", "is_leaf")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return (
        node_stats.filter((F.col("is_leaf") == 1) & (F.col("degree") > 1)).count() == 0
    )
