"""Conversion between image files (photos and volumetric scans) and voxel tables.

Decoded rows have ``path``, ``nx``, ``ny``, ``nz``, ``spacing``, ``voxels`` and ``problem``. A file that cannot be
decoded keeps its row, with the error message in ``problem`` and null image fields, so it never fails the job.
"""

import gzip
import math
import struct
import zlib
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.arrow import add_batch_columns
from fitloom.operators.images.volumes import IMAGE_TYPE, to_image_array, iter_volumes
from fitloom.sources.byte_ranges import (
    split_into_byte_ranges,
    repartition_ranges,
    list_files,
    open_file,
    get_max_partition_bytes,
)
from fitloom.sources.file_tree import write_tree
from fitloom.sources.tiff import BYTE_ORDERS, decode_tiff
from fitloom.storage import new_scratch_path, store

_DECODED_SCHEMA = (
    "nx int, ny int, nz int, spacing array<double>, voxels array<float>, problem string"
)
_TILE_SCHEMA = f"path string, shape array<int>, spacing array<double>, origin array<int>, image {IMAGE_TYPE}"

# The NIfTI-1 header fields used here with their byte offsets, and the format's datatype codes.
_NIFTI_HEADER = np.dtype(
    {
        "names": [
            "sizeof_hdr",
            "dim",
            "datatype",
            "bitpix",
            "pixdim",
            "vox_offset",
            "scl_slope",
            "scl_inter",
            "magic",
        ],
        "formats": [
            "<i4",
            "(8,)<i2",
            "<i2",
            "<i2",
            "(8,)<f4",
            "<f4",
            "<f4",
            "<f4",
            "S4",
        ],
        "offsets": [0, 40, 70, 72, 76, 108, 112, 116, 344],
    }
)
_NIFTI_TYPES = {
    2: "u1",
    4: "i2",
    8: "i4",
    16: "f4",
    64: "f8",
    256: "i1",
    512: "u2",
    768: "u4",
}
_NIFTI_MAGIC = b"n+1"
_GZIP_MAGIC = b"\x1f\x8b"
# Magic bytes for BMP, GIF, JPEG and PNG.
_PHOTO_MAGICS = (b"BM", b"GIF8", b"\xff\xd8\xff", b"\x89PNG")


class _NiftiLayout(NamedTuple):
    shape: list[int]
    spacing: list[float] | None
    offset: int
    number_type: np.dtype
    slope: np.float32
    intercept: np.float32

    @classmethod
    def of(cls, data: bytes) -> "_NiftiLayout":
        if len(data) < _NIFTI_HEADER.itemsize:
            raise ValueError("not a known image format")
        byte_order = (
            "<" if int.from_bytes(data[:4], "little") == _NIFTI_HEADER.itemsize else ">"
        )
        (header,) = np.frombuffer(data, _NIFTI_HEADER.newbyteorder(byte_order), count=1)
        if header["magic"] != _NIFTI_MAGIC or header["datatype"] not in _NIFTI_TYPES:
            raise ValueError("not a known image format")
        dims = [*header["dim"][1 : header["dim"][0] + 1].tolist(), 1, 1, 1]
        if min(dims) < 1 or math.prod(dims[3:]) != 1:
            raise ValueError("not a single volume")
        pixdim = header["pixdim"][1:4]
        dtype = np.dtype(byte_order + _NIFTI_TYPES[header["datatype"]])
        spacing = pixdim.tolist() if (pixdim > 0).all() else None
        return cls(
            dims[:3],
            spacing,
            int(header["vox_offset"]),
            dtype,
            header["scl_slope"],
            header["scl_inter"],
        )

    def voxels(self, data: bytes, count: int, offset: int = 0) -> np.ndarray:
        values = np.frombuffer(data, self.number_type, count, offset)
        if np.isfinite(self.slope) and self.slope:
            values = values * self.slope + self.intercept
        return values.astype(np.float32)


def decode_images(files: DataFrame) -> DataFrame:
    """Decode the ``content`` of each ``path`` as a photo (one greyscale or three colour channels) or a NIfTI-1 scan.

    The format is detected from magic bytes, regardless of file name. Scans and baseline TIFFs are decoded directly.
    Other photos are read by Spark's image data source from temporary copies, named so that Spark does not skip them.
    """

    def decode_batch(batch: pa.RecordBatch) -> list:
        return list(zip(*map(_decode, batch["content"].to_pylist())))

    schema = f"{_DECODED_SCHEMA}, undecoded binary"
    results_df = store(
        add_batch_columns(
            files.select("path", "content"), decode_batch, schema, drop=["content"]
        )
    )
    decoded_df = results_df.where(F.col("undecoded").isNull()).drop("undecoded")
    fallback_df = results_df.dropna(subset="undecoded").select(
        "path", F.sha2("path", 256).alias("name"), "undecoded"
    )
    return (
        decoded_df
        if fallback_df.isEmpty()
        else decoded_df.union(_decode_with_spark(fallback_df))
    )


def read_nifti_tiles(spark: SparkSession, path: str, tile_voxels: int) -> DataFrame:
    """Read NIfTI-1 scans of any size as tiles with their ``path`` and ``spacing``, failing on any other format.

    Each tile holds as many whole rows or planes as fit in ``tile_voxels``. Uncompressed files are split across tasks.
    A gzipped file is streamed by a single task, which keeps one tile in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_TILE_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            for *metadata, volume in _iter_nifti_tiles(
                split["path"], split["start"], split["end"], tile_voxels
            ):
                yield pa.record_batch(
                    [[split["path"]], *zip(metadata), to_image_array([volume])],
                    schema=schema,
                )

    return repartition_ranges(
        split_into_byte_ranges(list_files(spark, path), get_max_partition_bytes(spark))
    ).mapInArrow(read_partition, _TILE_SCHEMA)


def encode_nifti(image: Column, spacing: Column) -> Column:
    """Encode a valid image as gzipped NIfTI-1 bytes for ``write_tree``. Unknown spacing is written as 0."""

    def encode_volume(volume: np.ndarray, pixdim: list[float] | None) -> bytes:
        header = np.zeros((), _NIFTI_HEADER)
        header["sizeof_hdr"], header["vox_offset"], header["magic"] = (
            header.nbytes,
            header.nbytes + 4,
            _NIFTI_MAGIC,
        )
        header["datatype"], header["bitpix"] = 16, 32
        header["dim"] = [3, *volume.shape[::-1], 1, 1, 1, 1]
        header["pixdim"][:4] = [
            1,
            *(pixdim if pixdim and len(pixdim) == 3 else [0, 0, 0]),
        ]
        return gzip.compress(
            header.tobytes() + bytes(4) + volume.astype("<f4").tobytes(),
            compresslevel=1,
            mtime=0,
        )

    @F.arrow_udf("binary")
    def encode_batch(images: pa.Array, spacings: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_volume, iter_volumes(images), spacings.to_pylist()), pa.binary()
        )

    return encode_batch(image, spacing)


def _decode(content: bytes | None) -> tuple:
    """Return the decoded fields, followed by the raw content if Spark must decode it and None otherwise."""
    try:
        if not content:
            raise ValueError("the file is empty")
        if content[:4] in BYTE_ORDERS and (planes := decode_tiff(content)) is not None:
            return (
                *planes.shape[::-1],
                None,
                planes.astype(np.float32).ravel(),
                None,
                None,
            )
        if content.startswith((*BYTE_ORDERS, *_PHOTO_MAGICS)):
            return *_decode_error_row(""), content
        return *_decode_nifti(content), None, None
    except (
        EOFError,
        OSError,
        OverflowError,
        ValueError,
        struct.error,
        zlib.error,
    ) as error:
        return *_decode_error_row(str(error)), None


def _decode_with_spark(files: DataFrame) -> DataFrame:
    def decode_pixels(width: int, height: int, channels: int, data: bytes) -> tuple:
        if channels < 1:
            return _decode_error_row("the photo is damaged")
        planes = np.frombuffer(data, np.uint8).reshape(-1, channels).T[:3][::-1]
        return width, height, len(planes), None, planes.astype(np.float32).ravel(), None

    def decode_batch(batch: pa.RecordBatch) -> list:
        return list(
            zip(*map(decode_pixels, *(batch[name].to_pylist() for name in fields)))
        )

    scratch_dir = new_scratch_path(files.sparkSession, "photos")
    fields = ["width", "height", "nChannels", "data"]
    write_tree(files.select("name", "undecoded").toDF("path", "content"), scratch_dir)
    photos = files.sparkSession.read.load(scratch_dir, "image").select("image.*")
    photos_by_name = photos.select(
        F.substring_index("origin", "/", -1).alias("name"), *fields
    )
    pixels_df = files.select("name", "path").join(photos_by_name, "name").drop("name")
    return add_batch_columns(pixels_df, decode_batch, _DECODED_SCHEMA, drop=fields)


def _decode_error_row(error_message: str) -> tuple:
    return None, None, None, None, None, error_message


def _decode_nifti(content: bytes) -> tuple:
    data = gzip.decompress(content) if content.startswith(_GZIP_MAGIC) else content
    layout = _NiftiLayout.of(data)
    return (
        *layout.shape,
        layout.spacing,
        layout.voxels(data, math.prod(layout.shape), layout.offset),
    )


def _iter_nifti_tiles(
    uri: str, start: int, end: float, tile_voxels: int
) -> Iterator[tuple]:
    """Yield the scan shape, spacing, tile origin and voxels for each tile whose first byte is in ``[start, end)``."""
    with open_file(uri) as file:
        stream = file
        if file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC:
            stream, end = gzip.GzipFile(fileobj=file), math.inf if start == 0 else start
        file.seek(0)
        layout = _NiftiLayout.of(stream.read(_NIFTI_HEADER.itemsize))
        (nx, ny, nz), bytes_per_voxel = layout.shape, layout.number_type.itemsize
        planes_per_tile = max(tile_voxels // (nx * ny), 1)
        rows_per_tile = max(tile_voxels // nx, 1)
        for z, y in product(range(0, nz, planes_per_tile), range(0, ny, rows_per_tile)):
            if (
                start
                <= (tile_offset := layout.offset + (z * ny + y) * nx * bytes_per_voxel)
                < end
            ):
                tile_shape = (
                    min(planes_per_tile, nz - z),
                    min(rows_per_tile, ny - y),
                    nx,
                )
                stream.seek(tile_offset)
                voxels = layout.voxels(
                    stream.read(math.prod(tile_shape) * bytes_per_voxel),
                    math.prod(tile_shape),
                )
                yield layout.shape, layout.spacing, [0, y, z], voxels.reshape(
                    tile_shape
                )
