"""Spark session setup with the library's tuned defaults, and concurrent job submission."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Images expand to several times their size in a Python task, so use smaller Arrow batches than the default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on these settings, so any other session also works."""
    builder = SparkSession.builder.appName("fitloom").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Collection
) -> dict:
    """Run an independent Spark action on each item concurrently and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
