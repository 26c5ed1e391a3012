"""Listing and decoding image directories laid out as ``split/class_folder/file``."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.images.preparation import build_file_manifest
from fitloom.sources.delimited import write_delimited
from fitloom.sources.file_tree import list_tree, read_tree
from fitloom.sources.image_files import decode_images
from fitloom.sources.tables import load_table, repartition_small_scan
from fitloom.storage import new_scratch_path, store


def write_manifest(files: DataFrame, output_dir: str) -> DataFrame:
    """Build a labelled manifest from relative file paths, and write it as CSV in natural sort order."""
    manifest = build_file_manifest(files)
    write_delimited(manifest.orderBy("place"), output_dir)
    return manifest


def list_image_folder(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Write the labelled manifest of a directory tree without reading any file contents."""
    return write_manifest(list_tree(spark, root), output_dir)


def decode_image_folder(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Decode a directory tree into the ``decoded`` table, one row per file, and list the ``unreadable`` files as CSV."""
    return _decode_and_save(read_tree(spark, root), output_dir)


def encoded_file_decoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode image files stored as table rows, and list the unreadable files as CSV."""
    files = repartition_small_scan(
        load_table(spark, data_dir, "encoded_files").select("file_path", "content"),
        "file_path",
    )
    return _decode_and_save(
        files.toDF("path", "content"),
        output_dir or new_scratch_path(spark, "decoded-files"),
    )


def _decode_and_save(files: DataFrame, output_dir: str) -> DataFrame:
    decoded = store(decode_images(files), f"{output_dir}/decoded")
    write_delimited(
        decoded.dropna(subset="problem").select("path", "problem"),
        f"{output_dir}/unreadable",
    )
    return decoded
