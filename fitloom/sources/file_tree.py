"""Directory trees with one record per file, listed, read and written on the executors.

Spark's built-in listing would skip empty files and names that start with a dot or an underscore.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fitloom.arrow import MAX_BATCH_BYTES, create_local_df
from fitloom.session import repartition_without_coalescing
from fitloom.sources.hadoop import HadoopFolder
from fitloom.storage import materialize

WRITE_BUFFER_BYTES = 2**18
_ENTRY_SCHEMA = "path string, length bigint, is_folder boolean"


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ``path`` (relative to ``root``) and ``length``. Each directory level is listed in parallel."""
    uri = HadoopFolder(spark, root).uri

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_file_system(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                (
                    posixpath.join(folder, entry.base_name),
                    entry.size or 0,
                    entry.type == fs.FileType.Directory,
                )
                for entry in file_system.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}")
                )
            ]
            if entries:
                yield pa.record_batch(
                    list(zip(*entries)), names=["path", "length", "is_folder"]
                )

    folders = create_local_df(spark, [("",)], "path string")
    levels = []
    while not levels or not folders.isEmpty():
        levels.append(
            materialize(
                repartition_without_coalescing(folders, "path").mapInArrow(
                    list_folders, _ENTRY_SCHEMA
                )
            )
        )
        folders = levels[-1].filter("is_folder")
    return reduce(DataFrame.union, levels).filter("NOT is_folder").drop("is_folder")


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Add file ``content`` to the rows of :func:`list_tree`. Files are read in parallel, even within one directory."""
    uri = HadoopFolder(listing.sparkSession, root).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_file_system(uri)

        def read_content(path: str) -> bytes:
            with file_system.open_input_file(f"{base_path}/{path}") as file:
                return file.read()

        for batch in batches:
            for chunk in _split_batch_by_key(
                batch, pc.divide(pc.cumulative_sum(batch["length"]), MAX_BATCH_BYTES)
            ):
                yield chunk.append_column(
                    "content",
                    pa.array(map(read_content, chunk["path"].to_pylist()), pa.binary()),
                )

    repartitioned_df = repartition_without_coalescing(
        listing.select("path", "length"), "path"
    )
    return repartitioned_df.mapInArrow(
        read_partition, "path string, length bigint, content binary"
    )


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``path``, ``length`` and ``content`` of every file under ``root``."""
    return read_files(list_tree(spark, root), root)


def write_tree(df: DataFrame, root: str, order_by: Sequence[str] = ()) -> None:
    """Write each row's binary ``content`` to its relative ``path`` under a new directory, treating null as empty.

    Rows with the same path are streamed into one file, sorted by ``order_by``. Each file is renamed to its final path
    only once it is complete, so a retried task leaves no partially written record.
    """
    folder = HadoopFolder(df.sparkSession, root)
    folder.create()
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_file_system(uri)
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_batch_by_key(batch, batch["path"])
        )
        for path, file_chunks in groupby(
            chunks, key=lambda chunk: chunk["path"][0].as_py()
        ):
            target_path = posixpath.normpath(f"{base_path}/{path}")
            if not target_path.startswith(f"{base_path}/"):
                raise ValueError(f"The path {path!r} leads out of the tree.")
            file_system.create_dir(posixpath.dirname(target_path))
            with new_file(file_system, target_path) as stream:
                for file_chunk in file_chunks:
                    contents = pa.ListArray.from_arrays(
                        [0, len(file_chunk)], file_chunk["content"].fill_null(b"")
                    )
                    stream.write(pc.binary_join(contents, b"")[0].as_buffer())
        yield from ()

    sorted_df = (
        repartition_without_coalescing(df, "path")
        .sortWithinPartitions("path", *order_by)
        .select("path", "content")
    )
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def new_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, and rename the file to ``path`` on success."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path, buffer_size=WRITE_BUFFER_BYTES) as stream:
        yield stream
    system.move(temp_path, path)


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :class:`HadoopFolder` URI to a PyArrow file system and path, for use inside a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: pa.Array
) -> Iterator[pa.RecordBatch]:
    run_ends = pc.run_end_encode(keys).run_ends.to_pylist()
    return (batch[start:end] for start, end in zip([0, *run_ends], run_ends))
