"""Incremental count, mean and variance aggregates that avoid rescanning historical rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.aggregates import merge_moments, moments
from fitloom.sources.tables import SCHEMAS, load_table, table_path
from fitloom.sources.versioned import VersionedTable
from fitloom.storage import new_scratch_path
from fitloom.streaming.runner import upsert_aggregates, read_file_stream

CHUNK_SCHEMA = "l_returnflag string, month date, n bigint, mean double, variance double"
RUNNING_MOMENTS_SCHEMA = (
    "event_type string, n bigint, mean_value double, var_value double"
)


class MonthlyPriceSummaries:
    """A persisted table of price moments, keyed by return flag and shipping month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, CHUNK_SCHEMA, ["l_returnflag", "month"]
        )

    def load(self, line_items: DataFrame) -> None:
        """Upsert price moments by return flag and month. Each input group must be complete, as its summary is replaced."""
        month = F.trunc("l_shipdate", "month").alias("month")
        self._table.commit(
            moments(line_items, "l_extendedprice", ["l_returnflag", month])
        )

    def totals(self) -> DataFrame:
        """Return the moments for each return flag, using only the stored summaries."""
        merged = merge_moments(self._table.read(), ["l_returnflag"])
        return merged.withColumnsRenamed(
            {"mean": "mean_price", "variance": "var_price"}
        )


def merge_stored_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist monthly price moments for the line items, and merge the stored summaries into totals."""
    summaries = MonthlyPriceSummaries(
        spark, output_dir or new_scratch_path(spark, "monthly-moments")
    )
    summaries.load(load_table(spark, data_dir, "lineitem"))
    return summaries.totals()


def track_event_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the stored moments from Parquet files added since the last run."""
    events = read_file_stream(spark, input_path, SCHEMAS["events"], files_per_batch)
    running_moments = moments(events, "value", ["event_type"]).toDF(
        "event_type", "n", "mean_value", "var_value"
    )
    table = VersionedTable(
        spark, f"{output_dir}/moments", RUNNING_MOMENTS_SCHEMA, ["event_type"]
    )
    upsert_aggregates(
        running_moments, table, f"{output_dir}/progress"
    ).awaitTermination()
    return table.read()


def stream_running_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the count, mean and population variance of values per event type with a streaming aggregation."""
    output_dir = output_dir or new_scratch_path(spark, "running-moments")
    return track_event_files(spark, table_path(data_dir, "events"), output_dir)
