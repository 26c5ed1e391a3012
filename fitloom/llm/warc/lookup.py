"""Random access to WARC records: index a crawl once, then read only the byte ranges of the requested records."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.warc.members import ArchiveReader
from fitloom.llm.warc.reading import build_records_df
from fitloom.session import get_shuffle_partitions
from fitloom.sources.byte_ranges import open_file
from fitloom.storage import store

LOCATION_COLUMNS = ("path", "offset", "length")


def index_records(records: DataFrame) -> DataFrame:
    """Index each record by location, IDs, ``url``, ``host``, ``captured_at``, HTTP ``status`` and ``digest``.

    Missing or malformed values are null. Corrupt byte ranges are excluded.
    """
    fields = F.col("fields")
    return records.filter(fields.isNotNull()).select(
        *LOCATION_COLUMNS,
        *("record_type", "record_id", "original_id", "url"),
        F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"),
        fields["warc-date"].try_cast("timestamp").alias("captured_at"),
        F.regexp_extract("http_head", r"^HTTP/\S+ (\d{3})\b", 1)
        .try_cast("int")
        .alias("status"),
        fields["warc-payload-digest"].alias("digest"),
    )


def fetch_records(places: DataFrame) -> DataFrame:
    """Read the gzip member at each ``path``, ``offset`` and ``length``, returning the same rows as ``read_warc``.

    Locations are range-partitioned and sorted, so a file that holds most of them is split across tasks, and each task
    opens it once and reads sequentially. Locations are deduplicated, those with a null are dropped, other columns are
    ignored, and empty input returns no rows. A location that is not exactly one member raises an error, because it
    means the index is stale.
    """
    locations = store(places.select(*LOCATION_COLUMNS).dropna().distinct())
    sorted_locations = locations.repartitionByRange(
        get_shuffle_partitions(locations), *LOCATION_COLUMNS
    ).sortWithinPartitions(*LOCATION_COLUMNS)
    return build_records_df(sorted_locations, _read_records_at)


def _read_records_at(places: Iterator[dict]) -> Iterator[tuple]:
    for uri, file_locations in groupby(places, itemgetter("path")):
        with open_file(uri) as file:
            for offset, length in map(itemgetter("offset", "length"), file_locations):
                if (
                    member := ArchiveReader(file, offset + length).member_at(offset)
                ) is None or member.end < offset + length:
                    raise ValueError(
                        f"Bytes {offset} to {offset + length} of {uri} are not one gzipped member."
                    )
                yield from (
                    (uri, offset, length, record.fields, *record.http_parts())
                    for record in member.records
                )
