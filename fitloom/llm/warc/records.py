"""Parse and serialize WARC records: a version line, header fields, a blank line, a content block and two CRLFs."""

import re
from collections.abc import Mapping
from typing import NamedTuple

VERSION_PREFIX, VERSION = b"WARC/", "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
# WARC allows extension fields. This one links a record to its source row.
PAGE_ID_FIELD = "Page-ID"
REQUIRED_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[str | None, bytes]:
        """Split the block into HTTP header and body. Return ``(None, block)`` if it is not an HTTP message."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, self.block
        header, *body = _HTTP_HEADER_END.split(self.block, maxsplit=1)
        return header.decode("latin-1"), b"".join(body)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record to bytes, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_complete_records(data: bytes) -> tuple[list[Record], int]:
    """Return the leading complete records of ``data`` and the bytes consumed. Raise ``ValueError`` if malformed."""
    records, start = [], 0
    while (header_end := data.find(BLANK_LINE, start)) >= 0:
        _, *lines = _FOLDED_LINE.sub(
            " ", data[start:header_end].decode(errors="replace")
        ).split("\r\n")
        fields = {
            name.lower(): value.strip(" \t")
            for name, value in (line.split(":", 1) for line in lines)
        }
        if (
            not data.startswith(VERSION_PREFIX, start)
            or not REQUIRED_FIELDS <= fields.keys()
        ):
            raise ValueError("Not the head of a record.")
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if block_end + len(BLANK_LINE) > len(data):
            break
        if block_end < block_start or not data.startswith(BLANK_LINE, block_end):
            raise ValueError("A block does not end where its length says.")
        records.append(Record(fields, data[block_start:block_end]))
        start = block_end + len(BLANK_LINE)
    return records, start
