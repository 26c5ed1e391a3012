"""Polygon and landmark annotations. Pixel assignment uses exact integer arithmetic."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import map_batches
from fitloom.functions.geometry import ring_edges
from fitloom.functions.numbers import floor_div, truncating_div
from fitloom.functions.quads import (
    bounding_box,
    rectified_size,
    flatten_points,
    is_quad,
    ordered_corners,
    to_points,
)


def quad_geometry(boxes_df: DataFrame, keys: Sequence[str], box_col: str) -> DataFrame:
    """Compute the bounding box, ordered ``corners`` and rectified size of each quadrilateral.

    Negative coordinates are clipped to 0.
    """
    quads_df = boxes_df.filter(is_quad(box_col)).select(
        *keys, to_points(box_col, least=0).alias("points")
    )
    points = F.col("points")
    corners = F.col("corners")
    bounds = (
        bounding_box(points)[i].alias(name)
        for i, name in enumerate(("x_min", "y_min", "x_max", "y_max"))
    )
    width, height = rectified_size(corners)
    return quads_df.withColumn("corners", ordered_corners(points)).select(
        *keys,
        *bounds,
        flatten_points(corners).alias("corners"),
        width.alias("flat_width"),
        height.alias("flat_height"),
    )


def rasterize_polygons(
    polygons: DataFrame, keys: Sequence[str], points: Column, width: str, height: str
) -> DataFrame:
    """Rasterize each polygon's strict interior, clipped to the image, as maximal runs ``y``, ``x_first``, ``x_last``.

    Each scanline is swept from left to right over its edge intersections, so cost grows with the height of a polygon
    rather than its area. The interior is determined by the even-odd rule. No shuffle is needed.
    """
    top = F.greatest(F.array_min("points.y"), F.lit(0))
    bottom = F.least(F.array_max("points.y"), F.col(height) - 1)
    scanlines_df = (
        polygons.filter((F.col(width) > 0) & (F.col(height) > 0))
        .select(*keys, width, height, F.explode(F.array(points)).alias("points"))
        .filter(top <= bottom)
        .withColumn("edges", ring_edges(F.col("points")))
        .select(
            *keys,
            F.explode(F.sequence(top.cast("int"), bottom.cast("int"))).alias("y"),
            width,
            "edges",
        )
    )

    def rasterize_batch(batch: pa.RecordBatch) -> list:
        line_index, *x_bounds = _inside_runs(
            batch["edges"], batch["y"].to_numpy(), batch[width].to_numpy()
        )
        return [
            *batch.select([*keys, "y"]).take(line_index).columns,
            *(x.astype(np.int32) for x in x_bounds),
        ]

    passthrough_schema = "".join(
        f"{name} {dtype}, " for name, dtype in scanlines_df.select(*keys, "y").dtypes
    )
    return map_batches(
        scanlines_df, rasterize_batch, f"{passthrough_schema}x_first int, x_last int"
    )


def _inside_runs(
    edges: pa.ListArray, ys: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the scanline index, first pixel and last pixel of each interior run, given each scanline's edges."""
    line = pc.list_parent_indices(edges).to_numpy()
    x1, y1, x2, y2 = endpoints = np.array(
        [field.to_numpy() for field in edges.flatten().flatten()], np.int64
    )
    intersects = (np.minimum(y1, y2) <= ys[line]) & (ys[line] <= np.maximum(y1, y2))
    line, (x1, y1, x2, y2) = line[intersects], endpoints[:, intersects]
    dy = np.maximum(np.abs(y2 - y1), 1)
    x_numerator = x1 * dy + np.abs(ys[line] - y1) * (x2 - x1)
    # The edge covers pixels first..last of the scanline. The range is empty if it passes between two pixels.
    first = np.where(y1 == y2, np.minimum(x1, x2), -(-x_numerator // dy))
    last = np.where(y1 == y2, np.maximum(x1, x2), x_numerator // dy)

    # Flatten all scanlines onto one axis. Each scanline's events cancel out, so the cumulative sums need no reset.
    stride = int(widths.max()) + 1
    offsets, (start, end) = np.unique(
        line * stride + np.clip([first, last + 1], 0, widths[line]), return_inverse=True
    )
    edge_coverage = np.cumsum(
        np.bincount(start, minlength=len(offsets))
        - np.bincount(end, minlength=len(offsets))
    )
    crossings = np.cumsum(
        np.bincount(end[ys[line] > np.minimum(y1, y2)], minlength=len(offsets))
    )
    run_bounds = offsets[
        np.diff((crossings % 2 == 1) & (edge_coverage == 0), prepend=False)
    ]
    return *np.divmod(run_bounds[::2], stride), run_bounds[1::2] % stride - 1


class CenterCrop:
    """Converts coordinates between a photo and its square centre crop.

    The crop is taken after resizing the photo so that its shorter side is ``size`` pixels.
    """

    def __init__(self, width: Column, height: Column, size: int = 128):
        self._sides = {"x": width.cast("long"), "y": height.cast("long")}
        self._shorter = F.least(*self._sides.values())
        self._size = size

    def to_crop(self, axis: str, value: Column) -> Column:
        """Convert a photo coordinate on axis ``x`` or ``y`` to a crop coordinate, without clipping."""
        return value.cast("long") * self._size / self._shorter - self._margin(axis)

    def to_pixel(self, axis: str, value: Column) -> Column:
        """Return the index of the crop pixel that contains a photo coordinate."""
        return floor_div(value.cast("long") * self._size, self._shorter) - self._margin(
            axis
        )

    def to_photo(self, axis: str, pixel: Column) -> Column:
        """Convert a crop pixel index to a photo coordinate, truncated towards zero."""
        return truncating_div(
            (pixel + self._margin(axis)) * self._shorter, self._size
        ).cast("int")

    def _margin(self, axis: str) -> Column:
        scaled_side = F.rint(self._sides[axis] * self._size / self._shorter).cast(
            "long"
        )
        return floor_div(scaled_side - self._size, 2)
