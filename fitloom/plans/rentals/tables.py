"""Table loaders and filters shared by the rental jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.tables import load_table, repartition_small_scan


def in_split(name: str) -> Column:
    """Return a predicate matching listings in the given split, ``train`` or ``test``."""
    return F.col("data_split") == name


def load_distinct_reviews(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``review_id`` and the given review columns, dropping duplicate rows."""
    reviews = load_table(spark, data_dir, "listing_reviews").select(
        "review_id", *columns
    )
    return (
        repartition_small_scan(reviews, "review_id")
        if "comment_text" in columns
        else reviews
    ).distinct()
