"""Read WARC archives as DataFrames. Each task reads the records that start within its assigned byte ranges."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.llm.warc.members import ArchiveReader
from fitloom.llm.warc.records import PAGE_ID_FIELD
from fitloom.llm.warc.writing import UNKNOWN_URL
from fitloom.operators.joins import semi_join, lookup_join
from fitloom.sources.byte_ranges import (
    split_into_byte_ranges,
    repartition_ranges,
    list_files,
    open_file,
    get_max_partition_bytes,
)
from fitloom.storage import store

BATCH_BYTES = 4 * 2**20
# Estimated memory used by a record's header fields while it is buffered for a batch.
FIELD_BYTES = 1024
_RAW_SCHEMA = "path string, offset bigint, length bigint, fields map<string, string>, http_head string, payload binary"
_HEADER_FIELDS_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "original_id": "warc-refers-to",
    "url": "warc-target-uri",
}


def read_warc(
    spark: SparkSession, path: str, range_bytes: int | None = None, strict: bool = True
) -> DataFrame:
    """Read gzipped WARC archives from a file, directory or glob, one row per record regardless of ``range_bytes``.

    Each row has the ``path``, ``offset`` and ``length`` of its gzip member, all header ``fields`` keyed by lowercase
    name, the ``http_head`` if present, and the raw ``payload``. ``record_type``, ``record_id``, ``url`` and a
    revisit's ``original_id`` are also extracted as columns.

    Bytes outside a valid member raise an error. If ``strict`` is false, each corrupt range instead yields a row with
    only its location, and reading resumes after it. Each record is loaded fully into memory, whatever its size. A file
    compressed as a single member is not splittable, so one task streams it. Empty files and directories yield no rows.
    """

    def read_partition(ranges: Iterator[dict]) -> Iterator[tuple]:
        return (
            row
            for byte_range in ranges
            for row in _read_records_in_range(
                byte_range["path"], byte_range["start"], byte_range["end"], strict
            )
        )

    return build_records_df(
        repartition_ranges(
            split_into_byte_ranges(
                list_files(spark, path), range_bytes or get_max_partition_bytes(spark)
            )
        ),
        read_partition,
    )


def build_records_df(
    locations: DataFrame, read_partition: Callable[[Iterator[dict]], Iterator[tuple]]
) -> DataFrame:
    """Apply ``read_partition`` to each partition of ``locations``, returning rows in the :func:`read_warc` schema."""
    schema = to_arrow_schema(StructType.fromDDL(_RAW_SCHEMA))

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in read_partition(
            location for batch in batches for location in batch.to_pylist()
        ):
            rows.append(row)
            if (n_bytes := n_bytes + FIELD_BYTES + len(row[-1] or b"")) >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    header_columns = {
        column: F.col("fields")[field]
        for column, field in _HEADER_FIELDS_BY_COLUMN.items()
    }
    return locations.mapInArrow(read_batches, _RAW_SCHEMA).withColumns(header_columns)


def archived_pages(records: DataFrame) -> DataFrame:
    """Filter to response and revisit records, restoring the ``page_id`` and any null ``url`` of the written pages."""
    return records.where(F.col("record_type").isin("response", "revisit")).withColumns(
        {
            "page_id": F.col("fields")[PAGE_ID_FIELD.lower()].try_cast("long"),
            "url": F.nullif(F.col("url"), F.lit(UNKNOWN_URL)),
        }
    )


def resolve_revisits(
    records: DataFrame,
    inherited_cols: Sequence[str] = ("payload",),
    digest_col: str | None = None,
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from the record it refers to, or with null if that record is missing.

    The input is materialized once, so select only the required columns first. Records with the same ID are assumed to
    be identical. Many crawlers omit the original record's ID from revisits. If ``digest_col`` names a payload digest
    column, such a revisit resolves to the record with the smallest ID among those with the same digest.
    """
    stored_records = store(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = stored_records.where(is_revisit).drop(*inherited_cols)
    if digest_col:
        min_id_by_digest = (
            stored_records.where(~is_revisit)
            .groupBy(digest_col)
            .agg(F.min("record_id").alias("_first_id"))
        )
        joined = lookup_join(revisits, min_id_by_digest, digest_col, "left")
        revisits = joined.withColumn(
            "original_id", F.coalesce("original_id", "_first_id")
        ).drop("_first_id")
    originals = stored_records.where(~is_revisit).select(
        F.col("record_id").alias("original_id"), *inherited_cols
    )
    referenced_originals = semi_join(originals, revisits, "original_id").dropDuplicates(
        ["original_id"]
    )
    return stored_records.where(~is_revisit).unionByName(
        lookup_join(revisits, referenced_originals, "original_id", "left")
    )


def _read_records_in_range(
    uri: str, start: int, end: int, strict: bool
) -> Iterator[tuple]:
    with open_file(uri) as file:
        for member in ArchiveReader(file).members(start, end):
            location = uri, member.start, member.end - member.start
            if member.records:
                yield from (
                    (*location, record.fields, *record.http_parts())
                    for record in member.records
                )
            elif strict:
                raise ValueError(
                    f"Bytes {member.start} to {member.end} of {uri} are not gzipped WARC records."
                )
            else:
                yield *location, None, None, None
