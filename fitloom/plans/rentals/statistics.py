"""Descriptive statistics of listings, their calendars and their reviews."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import is_finite
from fitloom.operators import correlation
from fitloom.operators.aggregates import (
    activity_span,
    approximate_medians,
    availability_ratio,
    moments,
)
from fitloom.operators.joins import with_group_aggregates
from fitloom.operators.relational import top_k, union_tagged
from fitloom.plans.rentals.tables import load_distinct_reviews, in_split
from fitloom.sources.catalog import register_table
from fitloom.sources.delimited import read_delimited, write_delimited
from fitloom.sources.tables import SCHEMAS, load_table, repartition_small_scan
from fitloom.sources.text_files import read_ragged_numbers, write_ragged_numbers
from fitloom.storage import materialize, new_scratch_path

WAREHOUSE_SCHEMA = "listing_id bigint, listing_name string, price double, beds double"
RANKING_QUERIES = {
    "price": """
        SELECT listing_name, price AS score FROM IDENTIFIER(:listings)
        WHERE abs(price) < double('inf')
        ORDER BY score DESC, listing_name NULLS LAST LIMIT 1""",
    "price_per_bed": """
        SELECT DISTINCT listing_name, try_divide(price, beds) AS score FROM IDENTIFIER(:listings)
        WHERE abs(try_divide(price, beds)) < double('inf')
        ORDER BY score DESC, listing_name NULLS LAST LIMIT 10""",
}
NUMERIC_FEATURES = ("bathrooms", "bedrooms", "beds", "latitude", "longitude", "price")


def summarise_price_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Compute the count, mean and population variance of the prices in text files, and write the summary as CSV."""
    summary = materialize(
        moments(read_ragged_numbers(spark, input_dir), "number").toDF(
            "n", "mean_price", "var_price"
        )
    )
    write_delimited(summary, output_dir)
    return summary


def price_mean_variance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the listing prices as text files with two or three values per line, and summarise those files."""
    output_dir = output_dir or new_scratch_path(spark, "prices")
    priced_listings = load_table(spark, data_dir, "listings").filter(is_finite("price"))
    write_ragged_numbers(priced_listings, "price", f"{output_dir}/lines")
    return summarise_price_files(spark, f"{output_dir}/lines", f"{output_dir}/summary")


def warehouse_top_rankings(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Register the listings as a new catalog table and query the highest price and the top ten prices per bed."""
    table = table or f"listings_{uuid.uuid4().hex}"
    register_table(
        load_table(spark, data_dir, "listings"),
        table,
        WAREHOUSE_SCHEMA,
        new_scratch_path(spark, "warehouse"),
    )
    order = [F.desc("score"), F.asc_nulls_last("listing_name")]
    rankings = {
        name: top_k(spark.sql(sql, {"listings": table}), order, 10)
        for name, sql in RANKING_QUERIES.items()
    }
    return union_tagged(rankings, "ranking")


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman and Kendall correlations between capacity and price per property type, with their means."""
    listings = load_table(spark, data_dir, "listings").filter(is_finite("price"))
    correlations_by_type = correlation.rank_correlations(
        listings, "accommodates", "price", ["property_type"]
    )
    return with_group_aggregates(
        correlations_by_type,
        mean_spearman=F.avg("spearman"),
        mean_kendall=F.avg("kendall"),
    )


def feature_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians of the numeric training columns for imputation, using a single-pass sketch."""
    return approximate_medians(
        load_table(spark, data_dir, "listings").filter(in_split("train")),
        NUMERIC_FEATURES,
    )


def rate_calendar_files(
    spark: SparkSession, input_path: str, multiline: bool = False
) -> DataFrame:
    """Compute each listing's ratio of unavailable to available days and its time on the market from calendar CSVs.

    Set ``multiline`` if fields may contain line breaks. This prevents Spark from splitting a file across tasks.
    """
    flag = F.col("available")
    calendar = read_delimited(
        spark, input_path, SCHEMAS["listing_calendar"], multiline=multiline
    )
    return availability_ratio(
        calendar,
        "listing_id",
        "calendar_date",
        F.when(flag.isin("t", "f"), flag == "t"),
    )


def calendar_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the availability calendar as CSV, and compute each listing's popularity from it."""
    output_dir = output_dir or new_scratch_path(spark, "calendar")
    calendar = repartition_small_scan(
        load_table(spark, data_dir, "listing_calendar"), "calendar_date"
    )
    # Replacing line breaks with spaces does not affect the result: the flag is invalid either way.
    single_line_flag = F.replace(
        F.replace("available", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    write_delimited(calendar.withColumn("available", single_line_flag), output_dir)
    return rate_calendar_files(spark, output_dir)


def listing_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's review count, distinct reviewer count, and time since its first and last reviews."""
    reviews = load_distinct_reviews(
        spark, data_dir, "listing_id", "review_date", "reviewer_id"
    )
    activity = activity_span(reviews, "listing_id", "review_date", "reviewer_id")
    return activity.withColumnRenamed("n_distinct", "reviewers")
