"""Readers and writers for line-oriented text: corpora, lines of numbers and JSON arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.arrow import map_batches
from fitloom.functions.text import tokenize
from fitloom.operators.joins import lookup_join
from fitloom.storage import materialize


def bundle_rows(df: DataFrame, item: Column, sizes: Sequence[int]) -> DataFrame:
    """Group the string ``item`` of consecutive rows into ``items`` arrays whose lengths cycle through ``sizes``.

    Arrays never span Arrow batches, so no shuffle is needed but the last array of a batch may be shorter.
    """

    def chunk_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        offsets = np.cumsum(np.resize(sizes, batch.num_rows))
        return [
            pa.ListArray.from_arrays(
                [0, *offsets[offsets < batch.num_rows], batch.num_rows], batch["item"]
            )
        ]

    return map_batches(
        df.select(item.alias("item")), chunk_batch, "items array<string>"
    )


def read_lines(
    spark: SparkSession, path: str, skip_head: int = 0, skip_tail: int = 0
) -> DataFrame:
    """Read ``file``, zero-based ``line_no`` and ``line``, optionally skipping each file's leading and trailing lines.

    LF is the only line terminator. Large files are read in parallel: lines are numbered within each split,
    then offset by the line counts of the preceding splits.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    split_stats = lines.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    file_window = Window.partitionBy("file")
    split_offsets = split_stats.select(
        "file",
        "split",
        (F.sum("lines").over(file_window.orderBy("split")) - 1 - F.col("last")).alias(
            "shift"
        ),
        F.sum("lines").over(file_window).alias("n_lines"),
    )
    line_no = F.col("position") + F.col("shift")
    return (
        lookup_join(lines, split_offsets, ["file", "split"])
        .filter((line_no >= skip_head) & (line_no < F.col("n_lines") - skip_tail))
        .select("file", line_no.alias("line_no"), "line")
    )


def read_ragged_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``number`` per whitespace-separated token. Non-numeric tokens become null."""
    tokens = spark.read.text(path).select(
        F.explode(tokenize("value", "whitespace", lower=False)).alias("number")
    )
    return tokens.select(F.col("number").try_cast("double"))


def write_ragged_numbers(
    df: DataFrame, column: str, path: str, per_line: Sequence[int] = (3, 2)
) -> None:
    """Write a column's non-null numbers as lines whose lengths cycle through ``per_line``."""
    numbers = df.filter(F.col(column).isNotNull())
    bundle_rows(numbers, F.col(column).cast("string"), per_line).select(
        F.array_join("items", " ")
    ).write.text(path)


def read_json_arrays(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read files that each contain one JSON array, returning one row per element."""
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


def write_json_arrays(df: DataFrame, path: str, rows_per_file: int = 10_000) -> None:
    """Write files that each contain one JSON array of up to ``rows_per_file`` rows."""
    chunks = bundle_rows(df, F.to_json(F.struct("*")), [rows_per_file])
    documents = chunks.select(
        F.concat(F.lit("["), F.array_join("items", ",\n"), F.lit("]"))
    )
    documents.write.option("maxRecordsPerFile", 1).text(path)
