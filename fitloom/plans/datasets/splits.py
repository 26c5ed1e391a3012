"""Reproducible dataset splitting, balancing, ordering and generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators import ordering, sampling
from fitloom.plans.rentals.tables import load_distinct_reviews, in_split
from fitloom.sources.tables import load_table


def random_split(
    spark: SparkSession,
    data_dir: str,
    train: float = 0.8,
    valid: float = 0.15,
    test: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Assign each review to the training, validation or test split. Duplicate reviews never leak across splits."""
    split_fractions = {"train": train, "valid": valid, "test": test}
    return sampling.random_split(
        load_distinct_reviews(spark, data_dir), "review_id", split_fractions, seed
    )


def undersample_majority(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Balance the training listings by undersampling the most frequent room type to the size of the least frequent."""
    listings = (
        load_table(spark, data_dir, "listings")
        .filter(in_split("train"))
        .select("room_type", "listing_id")
    )
    sampled = sampling.undersample_majority(listings, "room_type", "listing_id", seed)
    indexed = ordering.with_row_index(sampled, ["listing_id"], ["room_type"])
    return indexed.select(
        "room_type", (F.col("row_index") + 1).alias("place"), "listing_id"
    )


def shuffled_minibatches(
    spark: SparkSession, data_dir: str, batch_size: int = 64, seed: int = 0
) -> DataFrame:
    """Shuffle all reviews into equal-sized minibatches for one epoch. Use a different seed for each epoch."""
    return sampling.assign_shuffled_batches(
        load_distinct_reviews(spark, data_dir), "review_id", batch_size, seed
    )


def ordered_trim(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Index the reviews by date, and drop the oldest and the newest ``fraction`` of rows."""
    reviews = load_distinct_reviews(spark, data_dir, "review_date")
    trimmed = ordering.trim_ends(
        reviews, [F.asc_nulls_last("review_date"), "review_id"], fraction
    )
    return trimmed.select("review_id", "row_index", "review_date")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order totals to the test listings by row position, as when filling a submission template with predictions."""
    template = (
        load_table(spark, data_dir, "listings")
        .filter(in_split("test"))
        .select("listing_id")
    )
    order_totals = load_table(spark, data_dir, "orders").select(
        "o_orderkey", F.col("o_totalprice").alias("attached")
    )
    zipped = ordering.zip_by_position(
        template, ["listing_id"], order_totals, ["o_orderkey"]
    )
    return zipped.select("listing_id", "row_index", "attached")


def synthetic_regression_rows(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, ...] = (1.5, 0.3, -0.7),
    noise: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Generate a regression dataset with known weights and one row per order, to test and benchmark model fitting."""
    ids = load_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("row_id")
    )
    return sampling.make_regression(ids, "row_id", weights, noise, seed)
