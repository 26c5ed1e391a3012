"""Decode baseline TIFF images: 8-bit grayscale or interleaved RGB, in uncompressed or Deflate-compressed strips."""

import struct
import zlib

import numpy as np

# Maps a file's four magic bytes to its byte order.
BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}

# TIFF codes for tags, integer field types and compression schemes.
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_PHOTOMETRIC = 262
_STRIP_OFFSETS = 273
_SAMPLES = 277
_STRIP_BYTES = 279
_PLANAR = 284
_PREDICTOR = 317
_VALUE_TYPES = {1: "u1", 3: "u2", 4: "u4"}
_DECOMPRESSORS = {1: bytes, 8: zlib.decompress, 32946: zlib.decompress}
# Supported (photometric interpretation, samples per pixel) pairs: BlackIsZero grayscale and RGB.
_LAYOUTS = ((1, 1), (2, 3))


def decode_tiff(data: bytes) -> np.ndarray | None:
    """Decode the first image to shape (channels, height, width), or return ``None`` if it uses unsupported features."""
    tags = _read_tags(data)

    def get_tag(tag: int) -> int:
        return tags.get(tag, [1])[0]

    is_plain_8bit = get_tag(_PLANAR) == get_tag(_PREDICTOR) == 1 and set(
        tags.get(_BITS, [1])
    ) == {8}
    is_supported = (get_tag(_PHOTOMETRIC), get_tag(_SAMPLES)) in _LAYOUTS and get_tag(
        _COMPRESSION
    ) in _DECOMPRESSORS
    if not (
        is_plain_8bit
        and is_supported
        and {_WIDTH, _HEIGHT, _STRIP_OFFSETS, _STRIP_BYTES} <= tags.keys()
    ):
        return None
    strips = (
        data[offset : offset + size]
        for offset, size in zip(tags[_STRIP_OFFSETS], tags[_STRIP_BYTES])
    )
    pixels = np.frombuffer(
        b"".join(map(_DECOMPRESSORS[get_tag(_COMPRESSION)], strips)), np.uint8
    )
    shape = get_tag(_HEIGHT), get_tag(_WIDTH), get_tag(_SAMPLES)
    if not 0 < (size := shape[0] * shape[1] * shape[2]) <= len(pixels):
        raise ValueError("the pixels are cut off")
    return pixels[:size].reshape(shape).transpose(2, 0, 1)


def _read_tags(data: bytes) -> dict[int, list[int]]:
    byte_order, tags = BYTE_ORDERS[data[:4]], {}
    (ifd_offset,) = struct.unpack_from(f"{byte_order}I", data, 4)
    (n_entries,) = struct.unpack_from(f"{byte_order}H", data, ifd_offset)
    for entry_offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * n_entries, 12):
        tag, field_type, count, value_offset = struct.unpack_from(
            f"{byte_order}HHII", data, entry_offset
        )
        if field_type in _VALUE_TYPES and count:
            dtype = np.dtype(byte_order + _VALUE_TYPES[field_type])
            # Values that fit in four bytes are stored inline in the offset field.
            start = entry_offset + 8 if count * dtype.itemsize <= 4 else value_offset
            tags[tag] = np.frombuffer(data, dtype, count, start).tolist()
    return tags
