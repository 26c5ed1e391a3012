import gzip
import struct
import zlib
from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fitloom.functions.images import image_struct
from fitloom.plans import imaging, rentals
from fitloom.sources.delimited import read_delimited, write_delimited
from fitloom.sources.file_tree import read_tree, write_tree
from fitloom.sources.image_files import encode_nifti
from fitloom.sources.text_files import read_lines, read_ragged_numbers
from fitloom.sources.versioned import VersionedTable
from fitloom.sources.word_vectors import read_word_vectors, write_word_vectors
from tests.support import assert_rows, read_csv, settings, spark_jobs


@pytest.mark.parametrize(("sep", "header"), [(",", True), ("\t", False), (";", True)])
def test_delimited_files_round_trip_arbitrary_text(spark, out, sep, header):
    fragments = ["", "a", " ", '"', "\\", "\r", "\n", "\t", ",", "#", "\x00", "😀"]
    texts = ["x\r\ny", None, "\\N", "null", *map("".join, product(fragments, repeat=3))]
    rows = [
        (i, text, date(2020, 2, 29) if i % 2 else None, text)
        for i, text in enumerate(texts)
    ]
    schema = "id int, middle string, day date, last string"
    write_delimited(spark.createDataFrame(rows, schema), out, sep, header)
    assert_rows(read_delimited(spark, out, schema, sep, header), rows)


def test_detects_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,text\r\n1,one\r\n2,\r\n")
    assert_rows(
        read_delimited(spark, str(tmp_path), "id int, text string"),
        [(1, "one"), (2, None)],
    )


def test_calendar_file_is_split_across_tasks_and_quoted_newline_requires_multiline(
    spark, tmp_path
):
    header = "listing_id,calendar_date,available\n"
    (tmp_path / "large.csv").write_text(header + "7,2019-01-01,f\n" * 4000)
    (tmp_path / "broken.csv").write_text(header + '7,2019-01-01,"f\nor not"\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}), spark_jobs(
        spark
    ) as jobs:
        assert (
            rentals.rate_calendar_files(spark, f"{tmp_path}/large.csv")
            .first()
            .busy_days
            == 4000
        )
    assert jobs[0] == [4]
    with pytest.raises(Exception, match="MALFORMED"):
        rentals.rate_calendar_files(spark, f"{tmp_path}/broken.csv").collect()
    assert (
        rentals.rate_calendar_files(spark, f"{tmp_path}/broken.csv", multiline=True)
        .first()
        .busy_days
        == 0
    )


def test_writers_do_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "kept").write_text("kept")
    with pytest.raises(AnalysisException):
        write_delimited(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_tree(
            spark.createDataFrame([("kept", b"new")], "path string, content binary"),
            str(tmp_path),
        )
    assert (tmp_path / "kept").read_text() == "kept"


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = ["é\r" * (i % 9) for i in range(500)]
    (tmp_path / "long.txt").write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "short.txt").write_text("1\n2\n3\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows(
            read_lines(spark, str(tmp_path), 2, 1).drop("file"),
            list(enumerate(lines))[2:-1],
        )


def test_reads_numbers_from_variable_length_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("  1  2.5\t3e2 \n\n   \n4 x\n")
    assert [
        row.number for row in read_ragged_numbers(spark, str(tmp_path)).collect()
    ] == [1, 2.5, 300, 4, None]


def test_word_vectors_round_trip_with_header_and_report_invalid_rows(spark, out):
    rows = [
        ("12", [float(np.float32(0.1)), -2.0]),
        ("a b\n%20", [1.0, 0.0]),
        ("short", [1.0]),
        ("none", None),
    ]
    write_word_vectors(
        spark.createDataFrame(rows, "word string, vector array<float>").coalesce(1),
        "word",
        "vector",
        out,
        2,
    )
    (file,) = Path(out).glob("*.gz")
    assert gzip.decompress(file.read_bytes()).startswith(b"4 2\n12 0.1 -2.0\n")
    valid_df, rejected_df = read_word_vectors(spark, out, 2)
    assert_rows(valid_df, rows[:2], tolerance=0)
    assert_rows(rejected_df, [("short 1.0",), ("none ",)])


def test_file_tree_writes_chunks_in_order_and_lists_files_in_natural_order(
    spark, tmp_path, out
):
    root = str(tmp_path / "a tree")
    rows = [
        ("val/no_tumour/case10.x", b"b", 2),
        ("val/no_tumour/case10.x", b"a", 1),
        ("train/é 1%/case9.x", b"c", 1),
        ("top", b"d", 1),
    ]
    write_tree(
        spark.createDataFrame(rows, "path string, content binary, at int"), root, ["at"]
    )
    assert_rows(
        read_tree(spark, root),
        [(rows[0][0], 2, b"ab"), (rows[2][0], 1, b"c"), ("top", 1, b"d")],
    )
    imaging.list_image_folder(spark, root, out)
    manifest = [
        (record["data_split"], record["label"], record["place"])
        for record in read_csv(out)
    ]
    assert manifest == [
        ("train", "é 1%", "1"),
        ("val", "no tumour", "2"),
        ("", "", "3"),
    ]


def test_write_tree_rejects_path_traversal(spark, tmp_path, out):
    with pytest.raises(Exception, match="leads out of the tree"):
        write_tree(
            spark.createDataFrame(
                [("../escaped", b"x")], "path string, content binary"
            ),
            out,
        )
    assert not (tmp_path / "escaped").exists()


def test_decodes_images_and_scans_and_reports_unreadable_files(spark, tmp_path, out):
    volume = spark.createDataFrame(
        [(2, 1, 2, [1.0, 2.0, 3.0, -4.5])],
        "nx int, ny int, nz int, voxels array<float>",
    )
    nifti = bytes(
        volume.select(encode_nifti(image_struct(), F.lit([0.5, 1.0, 2.0]))).first()[0]
    )
    big_endian = struct.pack(
        ">i36x8h14x2h2x8f3f224x4s4x2h",
        348,
        2,
        2,
        1,
        *[0] * 5,
        4,
        16,
        *[0] * 8,
        352,
        2,
        1,
        b"n+1",
        5,
        -5,
    )
    bitmap = struct.pack("<2sI4xIIiiHH24x", b"BM", 62, 54, 40, 2, 1, 1, 24) + bytes(
        [3, 2, 1, 30, 20, 200, 0, 0]
    )
    # The corrupt files are synthetic test data.
    files = {
        "a.nii.gz": nifti,
        "b.nii": big_endian,
        "c d+%20.bmp": bitmap,
        "cut.nii.gz": nifti[:40],
        "text.png": b"hello",
        "notes.txt": b"x",
    }
    (tmp_path / "tree").mkdir()
    for name, content in files.items():
        (tmp_path / "tree" / name).write_bytes(content)
    decoded = (
        imaging.decode_image_folder(spark, str(tmp_path / "tree"), out)
        .filter("problem IS NULL")
        .drop("problem")
    )
    expected = [
        ("a.nii.gz", 2, 1, 2, [0.5, 1, 2], [1, 2, 3, -4.5]),
        ("b.nii", 2, 1, 1, None, [11, -9]),
        ("c d+%20.bmp", 2, 1, 3, None, [1, 200, 2, 20, 3, 30]),
    ]
    assert_rows(decoded, expected)
    assert {record["path"] for record in read_csv(f"{out}/unreadable")} == {
        "cut.nii.gz",
        "text.png",
        "notes.txt",
    }


def encode_tiff(pixels, endian="<", deflated=False):
    """Encode a greyscale TIFF with one strip per row and the tags before the pixel data."""
    strips = [zlib.compress(bytes(row)) if deflated else bytes(row) for row in pixels]
    sizes = list(map(len, strips))
    tables_offset = 8 + 2 + 12 * 7 + 4
    offsets = np.cumsum([tables_offset + 8 * len(strips), *sizes[:-1]])
    scalar_tags = {
        256: len(pixels[0]),
        257: len(pixels),
        258: 8,
        259: 8 if deflated else 1,
        262: 1,
    }
    entries = [
        struct.pack(f"{endian}HHIH2x", tag, 3, 1, value)
        for tag, value in scalar_tags.items()
    ]
    for i, tag in enumerate((273, 279)):
        entries.append(
            struct.pack(
                f"{endian}HHII",
                tag,
                4,
                len(strips),
                tables_offset + 4 * i * len(strips),
            )
        )
    header = struct.pack(
        f"{endian}2sHIH", b"II" if endian == "<" else b"MM", 42, 8, len(entries)
    )
    return b"".join(
        [
            header,
            *entries,
            struct.pack(f"{endian}4x{2 * len(strips)}I", *offsets, *sizes),
            *strips,
        ]
    )


def test_image_folder_includes_all_files_regardless_of_name(spark, tmp_path, out):
    pixels = [[1, 2, 3], [4, 5, 255]]
    valid_files = {
        "plain.tif": encode_tiff(pixels),
        "_DSC1.tif": encode_tiff(pixels, ">"),
        "_other/.x.tif": encode_tiff(pixels, deflated=True),
        "IMG1.TIF": encode_tiff(pixels, ">", deflated=True),
    }
    # The corrupt files are synthetic test data.
    files = valid_files | {"empty.tif": b"", "corrupt.tif": encode_tiff(pixels)[:-2]}
    root = str(tmp_path / "tree")
    write_tree(
        spark.createDataFrame(list(files.items()), "path string, content binary"), root
    )
    assert {
        row.path
        for row in imaging.list_image_folder(spark, root, f"{out}/manifest").collect()
    } == set(files)
    decoded = (
        imaging.decode_image_folder(spark, root, out)
        .filter("problem IS NULL")
        .drop("problem")
    )
    assert_rows(
        decoded, [(name, 3, 2, 1, None, [1, 2, 3, 4, 5, 255]) for name in valid_files]
    )
    assert {record["path"] for record in read_csv(f"{out}/unreadable")} == {
        "empty.tif",
        "corrupt.tif",
    }


def test_versioned_table_returns_latest_committed_row_per_key(spark, out):
    schema = "key string, value int"
    table = VersionedTable(spark, out, schema, ["key"])
    assert table.read().collect() == []
    table.commit(spark.createDataFrame([("a", 1), (None, 1)], schema))
    table.commit(spark.createDataFrame([(None, None), ("b", 2)], schema))
    table.commit(spark.createDataFrame([("a", 99)], schema), version=1)
    with pytest.raises(Exception, match="failed write"):
        table.commit(
            spark.range(1).select(
                F.lit("a").alias("key"),
                F.raise_error("failed write").cast("int").alias("value"),
            )
        )
    assert_rows(table.read(), [("a", 1), (None, None), ("b", 2)])
    table.compact()
    table.commit(spark.createDataFrame([("b", 3)], schema))
    assert_rows(table.read(), [("a", 1), (None, None), ("b", 3)])
    assert_rows(table.read(before=1), [("a", 1), (None, 1)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
