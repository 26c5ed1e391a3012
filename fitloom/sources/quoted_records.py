"""Parallel record splitting for large delimited files whose fields may contain line breaks.

A line break ends a record if an even number of quotes precedes it. The first pass counts the quotes in each byte range,
a cumulative sum determines whether each range starts inside quotes, and a second pass extracts the records.
This requires quotes to occur only at field boundaries, which the first pass validates for both initial quote states.
"""

import csv
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.arrow import add_batch_columns
from fitloom.sources.byte_ranges import repartition_ranges, open_file

QUOTE, LINE_FEED, CARRIAGE_RETURN = b'"\n\r'
READ_BYTES = 4 * 2**20


def detect_quote_state(ranges: DataFrame, sep: str) -> DataFrame:
    """Add ``in_quotes`` (whether the byte range starts inside quotes) and the file's ``line_end`` to each range.

    ``line_end`` is null if quote counting is unreliable due to a misplaced or unclosed quote, or mixed line endings.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        splits = zip(*(batch[name].to_pylist() for name in ("path", "start", "end")))
        return list(
            zip(*(_count_quotes_and_line_ends(*split, ord(sep)) for split in splits))
        )

    file_window = Window.partitionBy("path")
    counts_df = add_batch_columns(
        repartition_ranges(ranges),
        count_batch,
        "quotes bigint, tallies array<array<bigint>>",
    )
    parity = (
        (F.sum("quotes").over(file_window.orderBy("start")) - F.col("quotes")) % 2
    ).cast("int")
    n_invalid, n_lf, n_crlf = (
        F.sum(F.get("tallies", "parity")[category]).over(file_window)
        for category in range(3)
    )
    is_well_formed = (n_invalid == 0) & (F.sum("quotes").over(file_window) % 2 == 0)
    line_end = F.when(is_well_formed, F.when(n_crlf == 0, "\n").when(n_lf == 0, "\r\n"))
    in_quotes = (F.col("parity") == 1).alias("in_quotes")
    return counts_df.withColumn("parity", parity).select(
        *ranges.columns, in_quotes, line_end.alias("line_end")
    )


def read_records(
    ranges: DataFrame, header: Sequence[str] | None, sep: str
) -> DataFrame:
    """Read each ``record`` without its terminator, skipping blank lines and normalizing embedded line endings to LF.

    If ``header`` is given, every file must start with those column names (case-insensitive), and that row is skipped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            for chunk_index, records in enumerate(
                _iter_records(
                    split["path"], split["start"], split["end"], split["in_quotes"]
                )
            ):
                if header and chunk_index == split["start"] == 0:
                    (file_header,), records = (
                        csv.reader([records[0].as_py().decode()], delimiter=sep),
                        records[1:],
                    )
                    if list(map(str.lower, file_header)) != list(
                        map(str.lower, header)
                    ):
                        raise ValueError(
                            f"The header of {split['path']} is {file_header}, not {header}."
                        )
                yield pa.record_batch(
                    {
                        "record": records,
                        "line_end": pa.repeat(split["line_end"], len(records)),
                    }
                )

    raw_df = repartition_ranges(ranges).mapInArrow(
        read_partition, "record binary, line_end string"
    )
    text = F.replace(F.col("record").cast("string"), "line_end", F.lit("\n"))
    return raw_df.select(F.rtrim(text, F.lit("\n")).alias("record")).filter(
        F.col("record") != ""
    )


def _count_quotes_and_line_ends(
    uri: str, start: int, end: int, sep: int
) -> tuple[int, list[list[int]]]:
    """Count a range's quotes and, for each initial quote state, its invalid characters, unquoted LFs and CRLFs."""
    n_quotes, counts = 0, np.zeros((2, 3), np.int64)
    is_field_boundary = np.isin(
        np.arange(256), [sep, QUOTE, LINE_FEED, CARRIAGE_RETURN]
    )
    with open_file(uri) as file:
        data_start = _get_bom_length(file)
        for position in range(max(start, data_start), end, READ_BYTES):
            # Read one extra byte on each side for lookbehind and lookahead. Treat the start and end of the file as LF.
            size, has_lookbehind = (
                min(READ_BYTES, end - position),
                position > data_start,
            )
            chunk = file.read_at(size + 1 + has_lookbehind, position - has_lookbehind)
            padded = np.frombuffer(
                (chunk if has_lookbehind else b"\n" + chunk).ljust(size + 2, b"\n"),
                np.uint8,
            )
            prev_bytes, current_bytes, next_bytes = (
                padded[:-2],
                padded[1:-1],
                padded[2:],
            )
            quote_pos, lf_pos, cr_pos = (
                np.flatnonzero(current_bytes == char)
                for char in (QUOTE, LINE_FEED, CARRIAGE_RETURN)
            )
            is_crlf = prev_bytes[lf_pos] == CARRIAGE_RETURN
            # Each of these positions is counted only if an even number of quotes precedes it.
            invalid_openings, invalid_closings = (
                quote_pos[~is_field_boundary[adjacent[quote_pos]]]
                for adjacent in (prev_bytes, next_bytes)
            )
            invalid_pos = np.concatenate(
                [
                    invalid_openings,
                    invalid_closings + 1,
                    cr_pos[next_bytes[cr_pos] != LINE_FEED],
                ]
            )
            for category, offsets in enumerate(
                [invalid_pos, lf_pos[~is_crlf], lf_pos[is_crlf]]
            ):
                counts[:, category] += np.bincount(
                    (n_quotes + quote_pos.searchsorted(offsets)) % 2, minlength=2
                )
            n_quotes += len(quote_pos)
    return n_quotes, counts.tolist()


def _iter_records(
    uri: str, start: int, end: int, in_quotes: bool
) -> Iterator[pa.BinaryArray]:
    """Yield arrays of the records that follow a range's unquoted LFs, plus the file's first record if ``start`` is 0."""
    with open_file(uri) as file:
        position, pending_bytes, n_to_skip = (
            max(start, _get_bom_length(file)),
            bytearray(),
            int(start > 0),
        )
        while position < file.size() and (position < end or not n_to_skip):
            chunk = file.read_at(READ_BYTES, position)
            quote_pos, lf_pos = (
                np.flatnonzero(np.frombuffer(chunk, np.uint8) == char)
                for char in (QUOTE, LINE_FEED)
            )
            record_ends = lf_pos[quote_pos.searchsorted(lf_pos) % 2 == in_quotes] + 1
            if position + len(chunk) == file.size():
                record_ends = np.append(record_ends, len(chunk))
            n_in_range = record_ends.searchsorted(end - position, "right")
            offsets = np.append(
                0, record_ends[: n_in_range + 1] + len(pending_bytes)
            ).astype(np.int32)
            pending_bytes += chunk
            if len(record_ends):
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(pending_bytes)]
                yield pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)[
                    n_to_skip:
                ]
                pending_bytes, n_to_skip = pending_bytes[offsets[-1] :], 0
            if n_in_range < len(record_ends):
                return
            position, in_quotes = (
                position + len(chunk),
                (in_quotes + len(quote_pos)) % 2,
            )


def _get_bom_length(file: pa.NativeFile) -> int:
    return len(BOM_UTF8) if file.read_at(len(BOM_UTF8), 0) == BOM_UTF8 else 0
