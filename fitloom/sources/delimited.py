"""CSV and TSV in the RFC 4180 dialect. Nulls are written as empty fields and empty strings as a pair of quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fitloom.sources.byte_ranges import (
    split_into_byte_ranges,
    list_files,
    get_scan_size_bytes,
    get_max_partition_bytes,
)
from fitloom.sources.quoted_records import read_records, detect_quote_state
from fitloom.storage import materialize

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty string as null unless nullValue is set to something else. This sentinel uses Unicode
# noncharacters, so it never appears in a file.
_UNUSED_NULL_MARKER = f"{chr(0xFDD0)}null{chr(0xFDD1)}"
# Files that require Spark's native reader: compressed files and files in Hive-style partition directories.
_COMPRESSED_OR_PARTITIONED_PATTERN = (
    r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$|=.*/"
)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    sep: str = ",",
    header: bool = True,
    multiline: bool | None = None,
    line_sep: str | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read delimited files, failing on a malformed record rather than dropping it.

    ``multiline`` allows line breaks in quoted fields and defaults to true if the schema has a string column. Spark
    reads each multiline file in a single task, so files larger than ``range_bytes`` (default: the session's split
    size) are split by quote counting instead. This costs an extra pass, so disable ``multiline`` if no field contains
    line breaks. Files that are compressed or do not conform to the dialect are still read in a single task.
    ``line_sep`` defaults to the header's line ending, or to LF if there is no header.
    """
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if multiline is None:
        multiline = any(isinstance(field.dataType, StringType) for field in read_schema)
    line_sep = line_sep or (None if header else "\n")
    range_bytes = range_bytes or get_max_partition_bytes(spark)
    parse_options = {
        "sep": sep,
        "nullValue": _UNUSED_NULL_MARKER,
        "mode": "FAILFAST",
        **_DIALECT,
    }
    file_options = {
        "header": header,
        "multiLine": multiline,
        "lineSep": line_sep,
        "enforceSchema": False,
    }
    native_df = spark.read.csv(path, read_schema, **file_options, **parse_options)
    if (
        not multiline
        or len(sep.encode()) > 1
        or get_scan_size_bytes(native_df) <= range_bytes
    ):
        return native_df
    large_files = list_files(spark, path).filter(F.col("length") > range_bytes)
    if large_files.isEmpty():
        return native_df

    ranges = detect_quote_state(
        split_into_byte_ranges(
            large_files.filter(
                ~F.col("path").rlike(_COMPRESSED_OR_PARTITIONED_PATTERN)
            ),
            range_bytes,
        ),
        sep,
    )
    splittable_ranges = materialize(
        ranges.filter(F.col("line_end") == (line_sep or F.col("line_end")))
    )
    records = read_records(
        splittable_ranges, read_schema.names if header else None, sep
    )
    parsed = F.from_csv(
        "record",
        read_schema.toDDL(),
        {name: str(value) for name, value in parse_options.items()},
    )
    metadata = native_df.metadataColumn("_metadata")
    unsplittable_files = large_files.join(
        splittable_ranges, "path", "left_anti"
    ).collect()
    is_unsplit = (metadata.file_size <= range_bytes) | metadata.file_path.isin(
        [file.file_path for file in unsplittable_files]
    )
    return native_df.filter(is_unsplit).unionByName(
        records.select(F.inline(F.array(parsed))), allowMissingColumns=True
    )


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    partition_by: Sequence[str] = (),
) -> None:
    """Write delimited files to a new directory, partitioned by the ``partition_by`` columns."""
    df.write.partitionBy(*partition_by).csv(
        path, sep=sep, header=header, lineSep="\n", **_DIALECT
    )
