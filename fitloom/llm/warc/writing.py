"""Write pages as WARC archives, deduplicating identical payloads with revisit records."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.text_arrays import limit_text_batch_size, iter_text_slices
from fitloom.llm.warc.members import GZIP_WINDOW
from fitloom.llm.warc.records import PAGE_ID_FIELD, format_record
from fitloom.operators.joins import lookup_join
from fitloom.sources.file_tree import new_file, open_file_system
from fitloom.sources.hadoop import HadoopFolder

# Below this payload size, a revisit record saves almost no space.
MIN_REVISIT_BYTES = 1000
UNKNOWN_URL = "about:invalid"
# The standard WARC profile for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory, one file per task.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest ID is written as a
    response and the rest as revisits of it. Payloads are compared by SHA-256, because the SHA-1 digest in the records
    is vulnerable to collision attacks.

    Pages are never truncated, and null ``html`` becomes an empty payload. Null IDs sort lowest, and rows tied for the
    largest ID are all written as responses. Duplicate rows produce duplicate records. Spaces and control characters in
    URLs are percent-encoded. Other columns are ignored, and empty input produces an empty directory. Each file is
    renamed to its partition's file name only once complete, so task retries neither duplicate nor lose records.
    """
    output_dir = HadoopFolder(pages.sparkSession, path)
    output_dir.create()
    uri = output_dir.uri
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        if first_row := next(rows, None):
            fs, base_path = open_file_system(uri)
            with new_file(
                fs, f"{base_path}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            ) as stream:
                for row in chain([first_row], rows):
                    stream.write(
                        zlib.compress(
                            _format_page_record(date, **row),
                            compression_level,
                            GZIP_WINDOW,
                        )
                    )
        yield from ()

    limit_text_batch_size(pages.sparkSession)
    _with_revisit_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string"
    ).write.format("noop").save(mode="append")


def _with_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each row's ``page`` and ``payload``, plus the ``original`` page it refers to if it is a revisit."""
    hashed_pages = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    by_digest = hashed_pages.filter(F.length("payload") >= min_bytes).groupBy("digest")
    originals = (
        by_digest.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    is_revisit = ~F.equal_null("page.page_id", "original.page_id")
    joined = lookup_join(hashed_pages, originals, "digest", "left", spread_by="page")
    return joined.select(
        "page", "payload", F.when(is_revisit, F.col("original")).alias("original")
    )


def _format_page_record(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    record_id, target_uri = _make_record_id_and_uri(date, digest, **page)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return format_record(fields, HTTP_HEADER_TEMPLATE % len(payload) + payload)
    original_id, original_uri = _make_record_id_and_uri(date, digest, **original)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, HTTP_HEADER_TEMPLATE % len(payload))


def _make_record_id_and_uri(
    date: str, digest: str, page_id: int | None, url: str | None
) -> tuple[str, str]:
    """Return a record's ID and target URI. The ID is deterministic, so a revisit in another task can refer to it."""
    target_uri = (
        UNKNOWN_URL
        if url is None
        else _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url)
    )
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {page_id} {digest}').urn}>",
        target_uri,
    )
