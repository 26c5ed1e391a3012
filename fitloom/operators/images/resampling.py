"""Geometric transforms and resampling of image columns. Positions outside the source image are filled with 0.

Images use linear interpolation. Masks use nearest-neighbour interpolation so that no new label values are introduced.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.operators.images.volumes import map_volumes

# One value per axis (x, y, z), each either a constant or a column.
PerAxis = Sequence[int | Column]


def reindex(
    image: Column,
    flips: PerAxis = (False, False, False),
    axes: PerAxis = (0, 1, 2),
    origin: PerAxis = (0, 0, 0),
    shape: PerAxis = (),
) -> Column:
    """Flip the flagged axes, permute the axes, then crop or pad to ``shape``, starting at ``origin``."""

    def transform(
        volume: np.ndarray,
        flip_flags: list[bool],
        axis_order: list[int],
        start: list[int],
        size: list[int],
    ) -> np.ndarray:
        source = np.flip(volume.T, np.flatnonzero(flip_flags)).transpose(axis_order)[
            start[0] :, start[1] :, start[2] :
        ]
        output = np.zeros(size or source.shape)
        overlap = tuple(map(slice, np.minimum(output.shape, source.shape)))
        output[overlap] = source[overlap]
        return output.T

    params = (
        F.array(*map(F.lit, values)).cast("array<int>")
        for values in (flips, axes, origin, shape)
    )
    return map_volumes(transform, image, *params)


def split_halves(image: Column) -> tuple[Column, Column]:
    """Split a side-by-side image into its left and right halves. If the width is odd, the last column is dropped."""
    half_width = F.shiftright(image.nx, 1)
    shape = (half_width, image.ny, image.nz)
    return reindex(image, shape=shape), reindex(
        image, origin=(half_width, 0, 0), shape=shape
    )


def warp(
    image: Column,
    is_mask: Column,
    size: tuple[int, int],
    degrees: float = 0.0,
    zoom: float = 1.0,
    shift: tuple[float, float] = (0.0, 0.0),
) -> Column:
    """Resize every plane to ``size`` (width, height), rotating and zooming it about its centre.

    ``shift`` translates the content by a fraction of the width and height.
    """
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))

    def transform(volume: np.ndarray, nearest: bool) -> np.ndarray:
        u, v = np.meshgrid(
            *(
                ((np.arange(n) + 0.5) / n - 0.5 - offset) / zoom
                for n, offset in zip(size, shift)
            )
        )
        _, ny, nx = volume.shape
        return sample(
            volume,
            [
                (u * cos - v * sin + 0.5) * nx - 0.5,
                (u * sin + v * cos + 0.5) * ny - 0.5,
            ],
            nearest,
        )

    return map_volumes(transform, image, is_mask)


def transform_planes(
    image: Column, is_mask: Column, degrees: Column, zoom: Column, shift: Column
) -> Column:
    """Rotate every plane anticlockwise and zoom it about its centre, then translate it, preserving its size.

    All parameters may vary by row. ``shift`` is an array of fractions of the width and height.
    """

    def transform(
        volume: np.ndarray,
        nearest: bool,
        angle: float,
        scale: float,
        offsets: list[float],
    ) -> np.ndarray:
        _, ny, nx = volume.shape
        cos = math.cos(math.radians(angle)) / scale
        sin = math.sin(math.radians(angle)) / scale
        u, v = np.meshgrid(
            *(
                np.arange(n) - (n - 1) / 2 - offset * n
                for n, offset in zip((nx, ny), offsets)
            )
        )
        return sample(
            volume,
            [u * cos - v * sin + (nx - 1) / 2, u * sin + v * cos + (ny - 1) / 2],
            nearest,
        )

    return map_volumes(transform, image, is_mask, degrees, zoom, shift)


def resize_and_crop(
    image: Column,
    is_mask: Column,
    resize_to: Column,
    origin: Column,
    size: Sequence[int],
) -> Column:
    """Resize every plane to ``resize_to``, replicating its border pixels, then crop ``size`` pixels from ``origin``.

    All three are in (x, y) order. The outer edges of the original and resized planes are aligned.
    """

    def transform(
        volume: np.ndarray,
        nearest: bool,
        resized_shape: list[int],
        crop_origin: list[int],
    ) -> np.ndarray:
        coords = (
            np.clip(
                ((2 * np.arange(start, start + length) + 1) * n_in - n_out)
                / (2 * n_out),
                0,
                n_in - 1,
            )
            for n_in, n_out, start, length in zip(
                volume.shape[::-1], resized_shape, crop_origin, size
            )
        )
        return sample(volume, np.meshgrid(*coords), nearest)

    return map_volumes(transform, image, is_mask, resize_to, origin)


def rotate(
    image: Column,
    is_mask: Column,
    degrees: Column,
    flips: Column,
    zoom: Column | float = 1.0,
) -> Column:
    """Flip, rotate and zoom a volume about its centre, preserving its shape.

    ``degrees`` and ``flips`` are arrays for the x, y and z axes. The transforms are composed first, so the volume is
    interpolated only once.
    """

    def transform(
        volume: np.ndarray,
        nearest: bool,
        angles: list[float],
        flip_flags: list[bool],
        scale: float,
    ) -> np.ndarray:
        matrix = inverse_transform_matrix(angles, flip_flags, scale)
        centre = (np.reshape(volume.shape[::-1], (3, 1, 1, 1)) - 1) / 2
        return sample(
            volume,
            np.tensordot(matrix, np.indices(volume.shape)[::-1] - centre, 1) + centre,
            nearest,
        )

    return map_volumes(transform, image, is_mask, degrees, flips, F.lit(zoom))


def correct_perspective(
    image: Column, corners: Column, width: Column, height: Column
) -> Column:
    """Warp a quadrilateral to a rectangle. ``corners`` is ``[x, y, ...]``, clockwise from the top left corner."""

    def transform(
        volume: np.ndarray, coords: list[int], nx: int, ny: int
    ) -> np.ndarray:
        top_left, top_right, bottom_right, bottom_left = np.column_stack(
            [np.reshape(coords, (4, 2)), np.ones(4)]
        )
        # In homogeneous coordinates, scale three corners so that they span a parallelogram with the fourth.
        basis = np.column_stack([-top_left, top_right, bottom_left])
        scales = np.linalg.lstsq(basis, bottom_right)[0]
        if scales.min() <= 1e-9:
            scales = np.ones(3)
        u, v = np.meshgrid(np.linspace(0, 1, nx), np.linspace(0, 1, ny))
        x, y, depth = np.tensordot(basis * scales, np.array([u + v - 1, u, v]), 1)
        return sample(volume, [x / depth, y / depth], nearest=False)

    return map_volumes(transform, image, corners, width, height)


def change_spacing(
    image: Column, spacing: Column, is_mask: Column, new_spacing: float = 1.0
) -> Column:
    """Resample a volume from voxel ``spacing`` (x, y, z) to isotropic voxels, preserving its origin."""

    def transform(
        volume: np.ndarray, axis_spacings: list[float], nearest: bool
    ) -> np.ndarray:
        for axis_spacing in axis_spacings:
            n = volume.shape[-1]
            ratio = axis_spacing / new_spacing
            positions = np.arange(math.ceil(n * ratio)) / ratio
            clamped = np.minimum(
                np.floor(positions + 0.5) if nearest else positions, n - 1
            )
            lower = clamped.astype(int)
            interpolated = _lerp(
                volume[..., lower],
                volume[..., np.minimum(lower + 1, n - 1)],
                clamped - lower,
            )
            volume = np.moveaxis(
                np.where(positions < n - 0.5, interpolated, 0.0), -1, 0
            )
        return volume

    return map_volumes(transform, image, spacing, is_mask)


def inverse_transform_matrix(
    degrees: Sequence[float], flips: Sequence[bool], zoom: float
) -> np.ndarray:
    """Return the matrix that inverts a flip, rotation and zoom, in coordinates relative to the volume's centre."""
    matrix = np.diag(np.where(flips, -1, 1)) / zoom
    for axis, angle in enumerate(np.radians(degrees)):
        rotation = [
            [1, 0, 0],
            [0, math.cos(angle), math.sin(angle)],
            [0, -math.sin(angle), math.cos(angle)],
        ]
        matrix = matrix @ np.roll(rotation, axis, (0, 1))
    return matrix


def sample(
    volume: np.ndarray, positions: Sequence[np.ndarray], nearest: bool
) -> np.ndarray:
    """Interpolate at fractional positions along the trailing axes, given x first. Leading axes are preserved."""
    padded = np.pad(
        volume, [(0, 0)] * (volume.ndim - len(positions)) + [(1, 1)] * len(positions)
    )
    flat = padded.reshape(*padded.shape[: -len(positions)], -1)
    return _interpolate(flat, list(zip(positions, padded.shape[::-1])), nearest, 0, 1)


def _interpolate(
    flat: np.ndarray, axes: list, nearest: bool, offset: np.ndarray | int, stride: int
) -> np.ndarray:
    """Interpolate recursively, one axis at a time.

    Defined at module level because a recursive closure would create a reference cycle and keep every image in memory
    until the garbage collector runs.
    """
    if not axes:
        return flat.take(offset, axis=-1)
    (positions, size), *remaining_axes = axes
    lower = np.floor(positions + 0.5 * nearest)

    def sample_neighbour(step: int) -> np.ndarray:
        index = np.clip(lower + step, 0, size - 1).astype(int)
        return _interpolate(
            flat, remaining_axes, nearest, offset + stride * index, stride * size
        )

    return (
        sample_neighbour(1)
        if nearest
        else _lerp(sample_neighbour(1), sample_neighbour(2), positions - lower)
    )


def _lerp(start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return start + (end - start) * weight
