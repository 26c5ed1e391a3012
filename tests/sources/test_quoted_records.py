"""Tests for reading large delimited files. All test data, including malformed records, is synthetic."""

import csv
import gzip
import io
from codecs import BOM_UTF8
from itertools import product

import pytest
from pyspark.sql import functions as F

from fitloom.sources import quoted_records
from fitloom.sources.delimited import read_delimited
from tests.support import assert_rows

SCHEMA = "id int, middle string, last string"
TEXTS = [
    None,
    "x\r\ny",
    '1,"a"\n' * 900,
    *map("".join, product(["", "é", " ", '"', "\\", "\r", "\n", ","], repeat=3)),
]
ROWS = [(i, text, text) for i, text in enumerate(TEXTS)]


def encode_csv(rows, line_ending="\n", header=(("id", "Middle", "last"),)):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=csv.QUOTE_STRINGS).writerows(
        [*header, *rows]
    )
    return buffer.getvalue().encode()


@pytest.mark.parametrize("range_bytes", [1, 2, 5, 64])
@pytest.mark.parametrize("start, end", [(b"", b"\n"), (BOM_UTF8, b"")])
def test_each_record_belongs_to_exactly_one_byte_range(
    tmp_path, monkeypatch, range_bytes, start, end
):
    monkeypatch.setattr(quoted_records, "READ_BYTES", 7)
    records = [encode_csv([row], header=()) for row in ROWS[3::11]]
    records[-1] = records[-1].removesuffix(b"\n") + end
    size, uri, actual, quotes = (
        (tmp_path / "a").write_bytes(start + b"".join(records)),
        f"file:{tmp_path}/a",
        [],
        0,
    )
    for split in (
        (uri, offset, min(offset + range_bytes, size))
        for offset in range(0, size, range_bytes)
    ):
        actual += [
            record.as_py()
            for batch in quoted_records._iter_records(*split, quotes % 2)
            for record in batch
        ]
        split_quotes, counts_by_parity = quoted_records._count_quotes_and_line_ends(
            *split, ord(",")
        )
        assert counts_by_parity[quotes % 2][0] == 0
        quotes += split_quotes
    assert list(filter(None, actual)) == records


@pytest.mark.parametrize("header", [True, False])
def test_file_with_quoted_newlines_is_split_across_tasks(spark, tmp_path, header):
    (tmp_path / "a b.csv").write_bytes(
        encode_csv(ROWS) if header else encode_csv(ROWS, header=())
    )
    df = read_delimited(spark, str(tmp_path), SCHEMA, header=header, range_bytes=999)
    rows_with_partition = df.withColumn("task", F.spark_partition_id()).collect()
    assert_rows([row[:-1] for row in rows_with_partition], ROWS)
    assert len({row.task for row in rows_with_partition}) > 1


def test_split_reader_matches_spark_csv_reader(spark, tmp_path):
    files = {
        "windows.csv": BOM_UTF8 + encode_csv(ROWS, "\r\n") + b"\r\n7,no,end",
        "blank lines.csv": encode_csv(ROWS).replace(b'\n100,"', b'\n\n\n100,"'),
        "stray quote.csv": encode_csv(ROWS[:99])
        + b'7,a 5" disk,or 3"\n'
        + encode_csv(ROWS, header=()),
        "mixed.csv": encode_csv(ROWS) + b"7,a,b\r\n",
        "compressed.csv.gz": gzip.compress(encode_csv(ROWS)),
        "small.csv": encode_csv(ROWS[:2]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    split_df = read_delimited(spark, str(tmp_path), SCHEMA, range_bytes=999)
    assert_rows(split_df, read_delimited(spark, str(tmp_path), SCHEMA).collect())


@pytest.mark.parametrize(
    "content, complaint",
    [
        (encode_csv([*ROWS, (1, "two")]), "MALFORMED"),
        (encode_csv(ROWS, header=[("id", "last", "middle")]), "header"),
    ],
    ids=["record", "header"],
)
def test_malformed_record_or_mismatched_header_raises(
    spark, tmp_path, content, complaint
):
    (tmp_path / "a.csv").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        read_delimited(spark, str(tmp_path), SCHEMA, range_bytes=999).collect()
