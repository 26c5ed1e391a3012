"""WARC reader and writer tests. All pages, URLs and corrupt files are synthetic test data."""

import gzip
import hashlib
import random
import re
import tracemalloc
import zlib
from base64 import b32decode
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from fitloom.llm import jobs
from fitloom.llm.warc import bodies, fetch_records, members, read_warc, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, spark_jobs

SCHEMA = "page_id bigint, url string, html string"
SHARED = "<p>shared</p>" * 100
JUST_LARGE = "é" * 500
JUST_SMALL = "x" * 999
PAGES = [
    (i, f"https://example.com/{i}", html)
    for i, html in enumerate([*EDGE_CASE_TEXTS, *[JUST_LARGE, JUST_SMALL] * 2])
]
PAGES += [(page_id, None, SHARED) for page_id in [*range(20, 60), None, 59, 30]]
PAGES += [
    (-1, "", "WARC/1.1\r\n\r\n\x1f\x8b\x08" * 3),
    (99, "https://example.com/é", "long " * 1_000_000),
]


def make_gzip_member(record_id, block, level=6):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    record = (
        f"{header}Note: folded\r\n\tline\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return gzip.compress(record, level)


def make_edge_case_members():
    """Build uncompressed gzip members containing gzip magic bytes, other gzip files, and short and long nested archives."""
    rng = random.Random(0)
    inner = [
        make_gzip_member("inner", rng.randbytes(rng.randrange(3000)))
        for _ in range(120)
    ]
    blocks = [
        members.GZIP_MAGIC * 50,
        gzip.compress(b"no record"),
        b"".join(inner[:3]),
        b"".join(inner),
        b"",
    ]
    blocks = [
        *blocks,
        *(rng.randbytes(rng.randrange(9000)) for _ in range(40)),
        *blocks,
    ]
    return [make_gzip_member(i, block, level=0) for i, block in enumerate(blocks)]


def read_in_ranges(data, range_bytes):
    ranges = (
        (start, min(start + range_bytes, len(data)))
        for start in range(0, len(data), range_bytes)
    )
    return [
        member
        for span in ranges
        for member in members.ArchiveReader(pa.BufferReader(data)).members(*span)
    ]


@pytest.mark.parametrize("range_bytes", [997, 4096, 70_000, 10**7])
def test_range_reads_return_each_member_once_and_skip_nested_members(range_bytes):
    parts = make_edge_case_members()
    actual = read_in_ranges(b"".join(parts), range_bytes)
    bounds = [0, *accumulate(map(len, parts))]
    assert [member[:2] for member in actual] == list(zip(bounds, bounds[1:]))
    assert [member.records[0].fields["warc-record-id"] for member in actual] == list(
        map(str, range(len(parts)))
    )


@pytest.mark.parametrize("range_bytes", [1, 2, 3, 50, 10**4])
def test_corruption_is_reported_once_regardless_of_range_boundaries(
    monkeypatch, range_bytes
):
    monkeypatch.setattr(members, "READ_BYTES", 7)
    valid = make_gzip_member("sound", b"text")
    wrong_length = gzip.compress(
        gzip.decompress(valid).replace(b"Length: 4", b"Length: 3")
    )
    corrupt_parts = [
        b"junk",
        valid[:-8] + bytes(8),
        wrong_length,
        gzip.compress(b""),
        valid[:30],
    ]
    parts = [part for corrupt in corrupt_parts for part in (corrupt, valid)][:-1]
    actual = read_in_ranges(b"".join(parts), range_bytes)
    bounds = [0, *accumulate(map(len, parts))]
    assert [member[:2] for member in actual] == list(zip(bounds, bounds[1:]))
    assert [bool(member.records) for member in actual] == [
        part == valid for part in parts
    ]


def test_range_read_amplification_is_bounded(monkeypatch):
    class CountingReader(pa.BufferReader):
        n_bytes = 0

        def read_at(self, nbytes, offset):
            self.n_bytes += nbytes
            return super().read_at(nbytes, offset)

    monkeypatch.setattr(members, "READ_BYTES", 2**14)
    rng = random.Random(0)
    file = CountingReader(
        b"".join(make_gzip_member(i, rng.randbytes(4000)) for i in range(1000))
    )
    assert len(list(members.ArchiveReader(file).members(2_000_000, 2_100_000))) > 20
    assert file.n_bytes < 250_000


def test_reads_one_external_file_with_multiple_tasks(spark, tmp_path):
    parts = make_edge_case_members()
    multi_record_member = gzip.compress(
        gzip.decompress(
            make_gzip_member("first", b"1") + make_gzip_member("second", b"2")
        )
    )
    (tmp_path / "a b.warc.gz").write_bytes(
        b"".join([*parts, multi_record_member, b"junk"])
    )
    (tmp_path / "empty.warc.gz").touch()
    records = read_warc(spark, str(tmp_path), range_bytes=20_000, strict=False)
    with spark_jobs(spark) as task_counts:
        rows = sorted(records.collect(), key=lambda row: row.offset)
    assert max(map(max, task_counts)) > 1
    assert [row.record_id for row in rows] == [
        *map(str, range(len(parts))),
        "first",
        "second",
        None,
    ]
    assert (rows[-2].payload, rows[-2].fields["note"], rows[-1].length) == (
        b"2",
        "folded line",
        4,
    )
    with pytest.raises(PythonException, match="not gzipped WARC"):
        read_warc(spark, str(tmp_path)).collect()


def test_written_files_conform_to_warc_spec(spark, out):
    pages = [
        (1, "https://example.com/a b\r\nWARC-Type: x", SHARED),
        (2, "https://example.com/2", SHARED),
    ]
    write_warc(
        documents(spark, pages, SCHEMA),
        out,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )
    text = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out).glob("*.warc.gz")
    ).decode()
    records = {}
    for header, content in (
        record.split("\r\n\r\n", 1) for record in text.split("WARC/1.1\r\n")[1:]
    ):
        fields = dict(line.split(": ", 1) for line in header.split("\r\n"))
        assert len(content) == int(fields["Content-Length"]) + 4 and content.startswith(
            "HTTP/1.1 200"
        )
        assert (
            b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
            == hashlib.sha1(SHARED.encode()).digest()
        )
        assert re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"])
        assert (SHARED in content) == (fields["WARC-Type"] == "response")
        records[fields["WARC-Type"]] = fields
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    assert (
        records["revisit"]["WARC-Target-URI"]
        == "https://example.com/a%20b%0D%0AWARC-Type:%20x"
    )
    assert records["response"]["WARC-Date"] == "2024-05-06T00:00:00Z"
    with pytest.raises(FileExistsError):
        write_warc(documents(spark, pages, SCHEMA), out)


@pytest.mark.parametrize("layout", ["many_tasks", "nothing_is_small"])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, request, tmp_path, out, layout
):
    request.getfixturevalue(layout)
    documents(spark, PAGES, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    index = jobs.page_archive_index(spark, str(tmp_path), out).collect()

    def expected_index_entry(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = {SHARED: 59, JUST_LARGE: 8}.get(html, page_id)
        reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *reference

    assert_rows(
        [row[:5] for row in index], [expected_index_entry(*page) for page in PAGES]
    )
    assert_rows(
        jobs.pages_from_archives(spark, out),
        [(page_id, url, html or "") for page_id, url, html in PAGES],
    )
    for row in index:
        member_bytes = Path(out, row.path).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert f"WARC-Type: {row.record_type}".encode() in gzip.decompress(member_bytes)


def test_empty_input_writes_empty_directory(spark, out):
    write_warc(documents(spark, [], SCHEMA), out)
    assert not list(Path(out).iterdir()) and read_warc(spark, out).collect() == []


def test_decodes_external_crawl_pages_like_a_browser(spark, tmp_path):
    def make_record(
        name, headers, body, record_type="response", digest=None, status=200
    ):
        block = f"HTTP/1.1 {status} Reason\r\n{headers}\r\n\r\n".encode() + body
        fields = f"WARC-Type: {record_type}\r\nWARC-Record-ID: {name}\r\nWARC-Date: 2020\r\nWARC-Target-URI: {name}\r\n"
        fields += f"WARC-Payload-Digest: {digest or name}\r\nContent-Type: application/http\r\n"
        return gzip.compress(
            f"WARC/1.0\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    def encode_chunked(body):
        return b"".join(
            b"%X;note\r\n%b\r\n" % (len(chunk), chunk)
            for chunk in (body[:11], body[11:], b"")
        )

    page = "<p>Café “déjà”</p>"
    meta_page = "<META charset='koi8-r'>Привет"
    html_header = "Content-Type: text/html"
    raw_body = page.encode()
    encoding_headers = "Transfer-Encoding: chunked\r\ncontent-encoding: GZIP"
    cases = {
        "plain": (f"{html_header}; charset=UTF-8", raw_body, page),
        "packed": (encoding_headers, encode_chunked(gzip.compress(raw_body)), page),
        "cut": ("Content-Encoding: gzip", gzip.compress(raw_body)[:-6], page),
        "unpacked": (encoding_headers, raw_body, page),
        "bare": ("Content-Encoding: deflate", zlib.compress(raw_body, wbits=-15), page),
        "western": (
            f'{html_header}; charset="ISO-8859-1"',
            page.encode("cp1252"),
            page,
        ),
        "meta": (
            f"{html_header}; charset=base64",
            meta_page.encode("koi8-r"),
            meta_page,
        ),
        "marked": (html_header, page.encode("utf-16"), page),
        "empty": (encoding_headers, b"", ""),
        "unknown": ("Content-Encoding: compress", raw_body, None),
    }
    records = [
        make_record(name, headers, body) for name, (headers, body, _) in cases.items()
    ]
    records += [
        make_record("image", "Content-Type: image/png", b"\x89PNG"),
        make_record("gone", html_header, raw_body, status=404),
    ]
    records += [
        make_record(f"{digest} again", html_header, b"", "revisit", digest)
        for digest in ("packed", "image", "lost")
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    expected = {name: text for name, (*_, text) in cases.items()} | {
        "packed again": page,
        "lost again": None,
    }
    assert_rows(
        jobs.pages_from_archives(spark, str(tmp_path)).drop("page_id"), expected.items()
    )


def test_body_exceeding_decompressed_size_limit_is_null():
    decoded = [
        bodies.decode_body("", "gzip", "", gzip.compress(b"x" * size), 1000)
        for size in (1000, 1001)
    ]
    assert decoded == ["x" * 1000, None]


@pytest.mark.parametrize(("coding", "codec"), [("br", "brotli"), ("zstd", "zstd")])
def test_decodes_brotli_and_zstandard_bodies_within_size_limit(coding, codec):
    page = "<p>Café " + " ".join(map(str, range(100_000)))
    compressed = pa.compress(page.encode(), codec, asbytes=True)
    size = len(page.encode())
    cases = [
        (compressed, size),
        (compressed, size - 1),
        (compressed[:-50], size),
        (page.encode(), size),
        (b"", size),
    ]
    assert [bodies.decode_body("", coding, "", *case) for case in cases] == [
        page,
        None,
        None,
        page,
        "",
    ]


def test_reads_single_member_archive_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(members, "HELD_BYTES", 2**16)
    monkeypatch.setattr(members, "READ_BYTES", 2**16)
    rng = random.Random(0)
    blocks = [rng.randbytes(200_000 if i == 7 else 10_000) for i in range(1000)]
    uncompressed = b"".join(
        gzip.decompress(make_gzip_member(i, block, 0)) for i, block in enumerate(blocks)
    )
    data = gzip.compress(uncompressed, 0)
    tracemalloc.start()
    try:
        (member,) = read_in_ranges(data, 2**22)
        assert all(
            record.block == block
            for record, block in zip(member.records, blocks, strict=True)
        )
        assert tracemalloc.get_traced_memory()[1] < len(uncompressed) / 4
    finally:
        tracemalloc.stop()
    for corrupt in (data[:-8] + bytes(8), gzip.compress(uncompressed[:-1], 0)):
        assert read_in_ranges(corrupt, 2**22) == [(0, len(corrupt), [])]


def test_fetches_indexed_records_without_full_file_scan(spark, tmp_path, out):
    pages = [
        (i, f"https://Site{i % 3}.example/{i}", f"<p>{i}</p>") for i in range(30)
    ] + [(30, None, None)]
    write_warc(
        documents(spark, pages, SCHEMA),
        out,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )
    jobs.crawl_index(spark, out).write.parquet(index_path := str(tmp_path / "index"))
    index = spark.read.parquet(index_path)
    expected = read_warc(spark, out).filter("url LIKE '%Site1%'").collect()
    assert len(expected) == 10 and index.count() == 31
    for file in Path(out).glob("*.warc.gz"):
        data = file.read_bytes()
        masked_data = bytearray(file.stat().st_size)
        for row in (row for row in expected if row.path.endswith(file.name)):
            masked_data[row.offset : row.offset + row.length] = data[
                row.offset : row.offset + row.length
            ]
        file.write_bytes(masked_data)

    condition = "host = 'site1.example' AND status = 200 AND captured_at = timestamp '2024-05-06T00:00:00Z'"
    selected_df = index.filter(condition)
    null_location_df = spark.sql("SELECT 'no place' AS fields")
    duplicated_df = selected_df.union(selected_df).unionByName(
        null_location_df, allowMissingColumns=True
    )
    for result_df in (
        jobs.crawl_records(spark, index_path, condition),
        fetch_records(duplicated_df),
    ):
        assert sorted(result_df.collect()) == sorted(expected)
    assert fetch_records(index.limit(0)).collect() == []
    with pytest.raises(PythonException, match="not one gzipped member"):
        fetch_records(index).collect()
