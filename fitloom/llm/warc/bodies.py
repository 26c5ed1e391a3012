"""Decode crawled HTTP responses to text, handling chunked transfer encoding, compression and legacy charsets."""

import codecs
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_INFLATED_BYTES = 2**28
# zlib wbits values for a gzip or zlib stream, and for a raw deflate stream.
_FRAMED = 32 + zlib.MAX_WBITS
_BARE = -zlib.MAX_WBITS
# Additional content encodings, mapped to their Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_READ_CHUNK_BYTES = 2**18
# How many leading bytes browsers scan for a meta charset, and the charsets they treat as Windows-1252.
_META_BYTES = 1024
_WESTERN = ("ascii", "iso8859-1")
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r?\n"
)


def is_html_page(http_head: Column) -> Column:
    """Return whether the response has status 200 and an HTML or missing content type."""
    return http_head.rlike(r"^HTTP/\S+ 200\b") & _extract_header(
        http_head, "content-type"
    ).rlike("html|^$")


def body_text(
    http_head: Column, payload: Column, max_bytes: int = MAX_INFLATED_BYTES
) -> Column:
    """Decode a response body to text; null if it decompresses beyond ``max_bytes`` or has an unknown content encoding.

    The charset comes from the byte order mark, the HTTP headers or a meta tag, in that order, and defaults to UTF-8.
    Invalid bytes are replaced. A truncated body yields partial text, except with Brotli and Zstandard, which yield
    null. A body that the crawler already decoded is used as is. Plain UTF-8 is decoded entirely in the JVM.
    """
    headers = [
        _extract_header(http_head, name)
        for name in ("transfer-encoding", "content-encoding", "content-type")
    ]
    is_plain_utf8 = (
        (headers[0] == "")
        & (headers[1] == "")
        & (F.regexp_extract(headers[2], _CHARSET_PATTERN, 1) == "utf-8")
    )

    @F.arrow_udf("string")
    def decode(
        transfer_encodings: pa.Array,
        content_encodings: pa.Array,
        content_types: pa.Array,
        bodies: pa.Array,
    ) -> pa.Array:
        rows = zip(
            *(
                column.to_pylist()
                for column in (
                    transfer_encodings,
                    content_encodings,
                    content_types,
                    bodies,
                )
            )
        )
        return pa.array(
            (None if row[-1] is None else decode_body(*row, max_bytes) for row in rows),
            pa.string(),
        )

    decoded = decode(*headers, F.when(~is_plain_utf8, payload))
    return F.when(is_plain_utf8, F.make_valid_utf8(payload.cast("string"))).otherwise(
        decoded
    )


def decode_body(
    transfer_encoding: str,
    content_encoding: str,
    content_type: str,
    body: bytes,
    max_bytes: int,
) -> str | None:
    """Decode a single response body as described in :func:`body_text`. Header values must be lowercase."""
    if "chunked" in transfer_encoding:
        body = _decode_chunked(body)
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        if len(body := _inflate(body, max_bytes + 1)) > max_bytes:
            return None
    elif content_encoding in _ARROW_CODECS:
        if (
            body := _decompress(body, _ARROW_CODECS[content_encoding], max_bytes)
        ) is None:
            return None
    elif content_encoding not in ("", "identity", "none"):
        return None
    if body.startswith((codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode(
            "utf-8" if body.startswith(codecs.BOM_UTF8) else "utf-16", "replace"
        )
    prefix = body[:_META_BYTES].decode("latin-1").lower()
    for charset in re.findall(_CHARSET_PATTERN, content_type) + re.findall(
        f"<meta[^>]*?{_CHARSET_PATTERN}", prefix
    ):
        try:
            text = body.decode(
                "cp1252" if codecs.lookup(charset).name in _WESTERN else charset,
                "replace",
            )
        except (LookupError, UnicodeError):
            continue
        # Some codecs emit lone surrogates, so re-encode to replace them.
        return text.encode(errors="replace").decode()
    return body.decode(errors="replace")


def _extract_header(http_head: Column, name: str) -> Column:
    return F.rtrim(
        F.regexp_extract(F.lower(http_head), rf"\n{name}:[ \t]*([^\r\n]*)", 1)
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunks[-1:] != [b""] and (
        size_match := _CHUNK_SIZE_PATTERN.match(body, position)
    ):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body


def _inflate(body: bytes, limit: int) -> bytes:
    for wbits in (_FRAMED, _BARE):
        decompressor = zlib.decompressobj(wbits)
        try:
            data = decompressor.decompress(body, limit)
        except zlib.error:
            continue
        # Raw deflate has no header, so only reaching the end of the stream shows that the body was not plain text.
        if (
            wbits == _FRAMED
            or (decompressor.eof and not decompressor.unused_data)
            or len(data) == limit
        ):
            return data
    return body


def _decompress(body: bytes, codec: str, max_bytes: int) -> bytes | None:
    data = bytearray()
    try:
        with pa.CompressedInputStream(pa.BufferReader(body), codec) as stream:
            while len(data) <= max_bytes and (chunk := stream.read(_READ_CHUNK_BYTES)):
                data += chunk
    except OSError:
        # Compressed data is almost never valid UTF-8, so a valid body was already decompressed by the crawler.
        return body if body.decode(errors="ignore").encode() == body else None
    return bytes(data) if len(data) <= max_bytes else None
