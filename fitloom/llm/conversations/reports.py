"""Per-conversation repair reports with fault counts, the edit script and a digest of the repaired messages."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fitloom.llm.text_arrays import limit_text_batch_size

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORTS_PER_BATCH = 10_000
_MAX_LONG = 2**63 - 1


def report_repairs(repaired: DataFrame) -> DataFrame:
    """Merge segments into one row per conversation: ``conv_id``, the ``COUNTS``, ``audit`` and ``repaired_sha256``.

    The digest covers the messages formatted as ``role:text`` lines. Single-segment conversations are hashed before the
    shuffle. SHA-256 is sequential, so the segments of a larger conversation stream through one task, one at a time.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message["role"], message["text"])
    )
    transcript = F.array_join(lines, "\n").cast("binary")
    is_whole = F.col("is_whole")
    segments_df = repaired.select(
        "conv_id",
        *COUNTS,
        "audit",
        F.when(is_whole, F.sha2(transcript, 256)).alias("repaired_sha256"),
        F.when(~is_whole, transcript).alias("transcript"),
        "segment",
    )
    schema = segments_df.drop("transcript", "segment").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def build_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = (
            _joined(segments) for _, segments in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(reports, REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    limit_text_batch_size(repaired.sparkSession)
    return (
        segments_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(build_reports, schema)
    )


def _joined(segments: Iterable[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNTS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for segment in segments:
        if segment["repaired_sha256"]:
            return segment
        totals = {
            name: _checked_add(total, segment[name]) for name, total in totals.items()
        }
        audits.append(segment["audit"])
        if segment["transcript"]:
            digest.update(separator + segment["transcript"])
            separator = b"\n"
    return (
        segment
        | totals
        | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
    )


def _checked_add(total: int | None, count: int | None) -> int | None:
    return (
        None
        if total is None or count is None or total + count > _MAX_LONG
        else total + count
    )
