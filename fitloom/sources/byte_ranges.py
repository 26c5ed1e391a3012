"""Byte-range splitting of large files, for formats whose record boundaries Spark's readers cannot find mid-file."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.file_tree import open_file_system

# Estimated cost of opening a file, as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 2**18


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per file scan partition."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_scan_size_bytes(df: DataFrame) -> int:
    """Return the total size of a scan's input files, from Spark's file listing statistics."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of the non-empty files Spark would read for a file, directory or glob.

    ``file_path`` is the percent-encoded path that identifies the file in Spark's scan metadata.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "length", "_metadata.file_path").filter(
        F.col("length") > 0
    )


def split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Explode each row of :func:`list_files` into the ``[start, end)`` byte ranges that cover the file."""
    if range_bytes < 1:
        raise ValueError("A range must hold at least one byte.")
    start_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")
    )
    ranges = files.withColumn("start", F.explode(start_offsets))
    return ranges.withColumn("end", F.least(F.col("start") + range_bytes, "length"))


def repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition byte ranges across all cores, or into more partitions if Spark would use more for their size."""
    spark = ranges.sparkSession
    n_ranges, n_bytes = ranges.agg(
        F.count("*"), F.sum(F.col("end") - F.col("start") + FILE_OPEN_COST_BYTES)
    ).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((n_bytes or 0) / get_max_partition_bytes(spark)),
    )
    return ranges.repartition(max(min(n_partitions, n_ranges), 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a listed file for random access inside a task."""
    file_system, path = open_file_system(uri)
    return file_system.open_input_file(path)
