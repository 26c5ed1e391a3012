"""Quadrilateral annotations. A box is an array of ``[x, y]`` pairs, with y increasing downwards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.functions.numbers import ColumnOrName, clip


def is_point(pair: Column) -> Column:
    """Check that an array contains exactly two non-null numbers."""
    return (F.array_size(pair) == 2) & ~F.exists(pair, F.isnull)


def is_quad(box: ColumnOrName) -> Column:
    """Check that a box contains exactly four points."""
    return (F.array_size(box) == 4) & F.forall(box, is_point)


def to_points(box: ColumnOrName, least: int | None = None) -> Column:
    """Convert a box to ``(x, y)`` structs, clamping coordinates to a minimum of ``least`` if given."""

    def to_point(pair: Column) -> Column:
        return F.struct(
            *(
                clip(pair[i], least).cast("long").alias(name)
                for i, name in enumerate("xy")
            )
        )

    return F.transform(box, to_point)


def flatten_points(points: Column) -> Column:
    """Flatten points to ``[x, y, x, y, ...]``."""
    return F.flatten(F.transform(points, lambda point: F.array(point.x, point.y))).cast(
        "array<int>"
    )


def bounding_box(points: Column) -> Column:
    """Return the bounding box as ``[min_x, min_y, max_x, max_y]``."""
    return F.array(
        *(agg(points[axis]) for agg in (F.array_min, F.array_max) for axis in "xy")
    ).cast("array<int>")


def ordered_corners(points: Column) -> Column:
    """Return the top-left, top-right, bottom-right and bottom-left corners.

    Ties go to the earlier point, so the same point can be returned twice.
    """

    def extreme_point(dx: int, dy: int) -> Column:
        return points[
            argmax(F.transform(points, lambda point: dx * point.x + dy * point.y))
        ]

    return F.array(
        extreme_point(-1, -1),
        extreme_point(1, -1),
        extreme_point(1, 1),
        extreme_point(-1, 1),
    )


def rectified_size(corners: Column) -> tuple[Column, Column]:
    """Return the rectified width and height: the longer of each pair of opposite sides, rounded down."""

    def side_length(i: int) -> Column:
        start, end = corners[i], corners[(i + 1) % 4]
        return F.sqrt((start.x - end.x) ** 2 + (start.y - end.y) ** 2)

    return F.greatest(side_length(0), side_length(2)).cast("int"), F.greatest(
        side_length(1), side_length(3)
    ).cast("int")
