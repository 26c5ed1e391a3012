"""Expressions for images and volumes, stored one per row so that processing never shuffles pixel data.

An image is a struct of ``nx``, ``ny``, ``nz`` and ``voxels``, with voxel (x, y, z) at ``x + nx * (y + ny * z)``.
The colour channels of a photo are stored along the z axis.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.arrays import let_many, is_finite_vector
from fitloom.functions.numbers import ColumnOrName, truncating_div

AXES = ("nx", "ny", "nz")
# Maximum pixel intensity of an 8-bit image.
WHITE = 255.0


def image_struct(*extra_cols: str) -> Column:
    """Build an image struct from the ``nx``, ``ny``, ``nz`` and ``voxels`` columns, plus any ``extra_cols``."""
    return F.struct(*AXES, "voxels", *extra_cols)


def image_shape(image: Column) -> Column:
    """Return the image shape as ``[nx, ny, nz]``."""
    return F.array(*(image[axis] for axis in AXES))


def is_valid_image(image: Column) -> Column:
    """Check that all dimensions are positive and the image has exactly ``nx * ny * nz`` voxels, all finite."""
    n_voxels = image.nx.cast("double") * image.ny * image.nz
    return is_finite_vector(image.voxels, n_voxels) & (image.nx > 0) & (image.ny > 0)


def foreground_centre(mask: Column) -> Column:
    """Return the centre ``[x, y, z]`` of the bounding box of a mask's non-zero voxels, or null if there are none."""

    def bbox_centre(row: Column) -> Column:
        def midpoint(stride: Column | int, size: Column) -> Column:
            coords = F.transform(row.marked, lambda i: truncating_div(i, stride) % size)
            return truncating_div(F.array_min(coords) + F.array_max(coords), 2).cast(
                "int"
            )

        midpoints = F.array(
            midpoint(1, mask.nx),
            midpoint(mask.nx, mask.ny),
            midpoint(mask.nx * mask.ny, mask.nz),
        )
        return F.when(F.array_size(row.marked) > 0, midpoints)

    return let_many(
        bbox_centre,
        marked=F.array_compact(
            F.transform(mask.voxels, lambda x, i: F.when(x != 0, i))
        ),
    )


def window_intensity(voxels: ColumnOrName, limit: float = 1024.0) -> Column:
    """Clip to ``[-limit, limit]`` and scale to ``[-1, 1]``, the usual windowing for CT intensities."""
    return F.transform(
        voxels,
        lambda value: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value / limit)),
    )


def stack_channels(*channels: Column) -> Column:
    """Interleave equal-length voxel arrays into a channels-last layout."""
    names = [f"channel{i}" for i in range(len(channels))]
    zipped = F.arrays_zip(
        *(channel.alias(name) for channel, name in zip(channels, names))
    )
    return F.flatten(
        F.transform(zipped, lambda voxel: F.array(*(voxel[name] for name in names)))
    )


def overlay_mask(image: Column, mask: Column, opacity: float = 0.2) -> Column:
    """Scale an 8-bit image's voxels to ``[0, 1]`` and alpha-blend a binarised single-channel mask into each channel."""

    def blend(value: Column, index: Column) -> Column:
        is_foreground = mask.voxels[index % (mask.nx * mask.ny)] != 0
        return (1 - opacity) * value / WHITE + opacity * is_foreground.cast("int")

    return F.transform(image.voxels, blend)
