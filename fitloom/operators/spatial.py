"""Point-in-polygon join as an equi-join on grid cells."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.geometry import ring_edges
from fitloom.functions.numbers import is_finite
from fitloom.operators.joins import get_broadcast_limit, lookup_join, estimate_row_bytes
from fitloom.storage import materialize


@dataclass(frozen=True)
class _GridAxis:
    """One axis of a uniform grid, spanning the minimum to the maximum coordinate of all shapes."""

    low: float
    high: float
    cells: int

    def cell(self, value: Column) -> Column:
        scale = self.cells / ((self.high - self.low) or 1.0)
        return F.when(
            value.between(self.low, self.high),
            F.floor((value - self.low) * scale).cast("int"),
        )

    def span(self, start: Column, end: Column) -> Column:
        return F.explode(F.sequence(self.cell(start), self.cell(end)))


def assign_region(
    points: DataFrame,
    key: str,
    x_col: str,
    y_col: str,
    shapes: DataFrame,
    priority_col: str,
    rings_col: str,
) -> DataFrame:
    """Left-join each point to the containing shape with the smallest ``priority_col``, which must be unique.

    Uses ray casting with the even-odd rule: a shape contains a point that is inside an odd number of its rings and
    not on any boundary. For the shapes that reach it, each grid cell indexes the edges that a rightward ray could
    intersect, so a point is joined to a few edges rather than to every polygon.
    """
    vertices = F.filter(
        "ring", lambda vertex: is_finite(vertex.x) & is_finite(vertex.y)
    )
    shape = F.struct(priority_col, *shapes.drop(priority_col, rings_col).columns).alias(
        "_shape"
    )
    rings = shapes.select(shape, F.explode(rings_col).alias("ring"))
    edges = materialize(rings.select("_shape", F.inline(ring_edges(vertices))))
    x_axis, y_axis, max_bytes = _build_grid(edges)
    x1, y1, x2, y2, px, py = map(F.col, ("x1", "y1", "x2", "y2", x_col, y_col))
    edge_index = (
        edges.withColumn("_band", y_axis.span(y1, y2))
        .withColumn(
            "_left", F.min(F.least(x1, x2)).over(Window.partitionBy("_shape", "_band"))
        )
        .withColumn("_column", x_axis.span(F.col("_left"), F.greatest(x1, x2)))
        .drop("_left")
    )
    cross_product = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
    on_edge = (cross_product == 0) & _is_between(px, x1, x2) & _is_between(py, y1, y2)
    crosses_ray = ((y1 > py) != (y2 > py)) & ((cross_product > 0) == (y2 > y1))
    point_cells = points.select(
        key,
        x_col,
        y_col,
        y_axis.cell(py).alias("_band"),
        x_axis.cell(px).alias("_column"),
    )
    best_matches = (
        lookup_join(
            point_cells,
            edge_index,
            ["_band", "_column"],
            small=max_bytes <= get_broadcast_limit(edges) or None,
        )
        .filter(on_edge | crosses_ray)
        .groupBy(key, "_shape")
        .agg(((F.count("*") % 2 == 1) & ~F.bool_or(on_edge)).alias("inside"))
        .filter("inside")
        .groupBy(key)
        .agg(F.min("_shape").alias("_shape"))
    )
    return points.join(best_matches.select(key, "_shape.*"), key, "left")


def _is_between(value: Column, bound_a: Column, bound_b: Column) -> Column:
    return value.between(F.least(bound_a, bound_b), F.greatest(bound_a, bound_b))


def _build_grid(edges: DataFrame) -> tuple[_GridAxis, _GridAxis, float]:
    """Return the x and y axes of the grid and an upper bound on the size of the edge index in bytes.

    The resolution grows with the edge count, so that each cell holds few edges.
    """
    extent_aggs = (agg(axis) for axis in ("x1", "y1") for agg in (F.min, F.max))
    size_aggs = (
        F.count("*"),
        F.sum(F.abs(F.col("y2") - F.col("y1"))),
        F.max(estimate_row_bytes(edges)),
    )
    x_min, x_max, y_min, y_max, n_edges, total_dy, max_row_bytes = edges.agg(
        *map(F.zeroifnull, (*extent_aggs, *size_aggs))
    ).first()
    x_axis = _GridAxis(x_min, x_max, math.isqrt(n_edges) // 4 + 1)
    y_axis = _GridAxis(y_min, y_max, 4 * math.isqrt(n_edges) + 1)
    max_edge_band_pairs = (
        total_dy / ((y_max - y_min) or 1.0) * y_axis.cells + 2 * n_edges
    )
    return x_axis, y_axis, max_edge_band_pairs * (x_axis.cells + 1) * max_row_bytes
