"""Find the gzip members that start within a byte range, without reading the file from the beginning.

Every occurrence of the gzip magic bytes is a candidate. It is a member if it decompresses to complete records and its
checksum is valid. Nested archives can still cause false positives: an inner archive is incompressible, so its members
appear verbatim in a stored deflate block. However, such a block holds at most 65,535 bytes, and the block boundary
interrupts the sequence of inner members. A member is therefore trusted if it starts a contiguous sequence of valid
members that is longer than that or reaches the end of the file.
"""

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from fitloom.llm.warc.records import VERSION_PREFIX, Record, parse_complete_records

# The two gzip magic bytes, followed by the ID of its only compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
MAX_STORED_BLOCK = 65_535
READ_BYTES, INFLATE_BYTES = 2**20, 2**13
# A member that decompresses to more than this is not buffered. It is decompressed once to validate and again to read.
HELD_BYTES = 2**24


class Member(NamedTuple):
    """A gzip member's byte range ``[start, end)`` and its records. A corrupt range has no records."""

    start: int
    end: int
    records: Iterable[Record]


class ArchiveReader:
    """Reader for an open file or its first ``size`` bytes. Keeps one read buffer and one record batch in memory."""

    def __init__(self, file: pa.NativeFile, size: int | None = None):
        self._file = file
        self._size = file.size() if size is None else min(size, file.size())
        self._window_start, self._window = 0, b""

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield each member that starts in ``[start, end)`` in full, followed by any corrupt range right after it."""
        position = self._trusted_offset(start, end)
        owns_previous = start == 0
        while position < self._size and (position < end or owns_previous):
            member = self._first_member(position, self._size) or Member(
                self._size, self._size, []
            )
            if member.start > position and owns_previous:
                yield Member(position, member.start, [])
            if owns_previous := start <= member.start < end:
                yield member
            position = member.end

    def member_at(self, start: int) -> Member | None:
        """Return the member at offset ``start``, or ``None`` unless it has complete records and a valid checksum."""
        n_records = 0
        try:
            for batch in self._lots(start):
                records, end = batch
                n_records += len(records)
        except (zlib.error, ValueError):
            return None
        if len(records) < n_records:
            records = (
                record
                for batch_records, _ in self._lots(start)
                for record in batch_records
            )
        return Member(start, end, records) if n_records else None

    def _trusted_offset(self, start: int, end: int) -> int:
        """Return an offset from which scanning finds the same members as a full scan of the file."""
        lookback = MAX_STORED_BLOCK
        while start > 0:
            if (first := self._first_member(start, end)) is None:
                return end
            last = first
            while (
                last
                and last.end < self._size
                and last.end - first.start <= MAX_STORED_BLOCK
            ):
                last = self.member_at(last.end)
            if last:
                return first.start
            start, lookback = start - lookback, 2 * lookback
        return 0

    def _first_member(self, start: int, end: int) -> Member | None:
        while start < end:
            window_offset = self._load(start)
            magic_index = self._window.find(
                GZIP_MAGIC,
                window_offset,
                window_offset + end - start + len(GZIP_MAGIC) - 1,
            )
            if magic_index < 0:
                start += max(len(self._window) - window_offset - len(GZIP_MAGIC) + 1, 1)
            elif member := self.member_at(start := start + magic_index - window_offset):
                return member
            else:
                start += 1
        return None

    def _lots(self, position: int) -> Iterator[tuple[list[Record], int]]:
        """Yield a member's records in batches of about :data:`HELD_BYTES`, each with the current file offset."""
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        buffer = bytearray()
        limit = HELD_BYTES
        while not decompressor.eof:
            if position >= self._size or not VERSION_PREFIX.startswith(
                buffer[: len(VERSION_PREFIX)]
            ):
                raise ValueError("Not a member of records.")
            window_offset = self._load(position)
            chunk = self._window[window_offset : window_offset + INFLATE_BYTES]
            buffer += decompressor.decompress(chunk)
            position += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof or len(buffer) > limit:
                records, n_bytes = parse_complete_records(bytes(buffer))
                del buffer[:n_bytes]
                limit = max(HELD_BYTES, 2 * len(buffer))
                yield records, position
        if buffer:
            raise ValueError("A member ends within a record.")

    def _load(self, position: int) -> int:
        """Ensure the read window covers any magic bytes at ``position``, and return their offset in the window."""
        required_end = min(position + len(GZIP_MAGIC), self._size)
        if position < self._window_start or required_end > self._window_start + len(
            self._window
        ):
            self._window_start = position
            self._window = self._file.read_at(
                min(READ_BYTES, self._size - position), position
            )
        return position - self._window_start
