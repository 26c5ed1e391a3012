"""Fit quadrilaterals to pixel masks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import add_batch_columns
from fitloom.functions.quads import rectified_size, flatten_points, to_points
from fitloom.operators.images.volumes import iter_volumes
from fitloom.session import repartition_without_coalescing

REFINEMENT_ITERATIONS = 3
_QUAD_SCHEMA = "traced boolean, box array<array<int>>"
# Direction vectors of the top-left, top-right, bottom-right and bottom-left corners.
_DIAGONALS = np.array([[-1, -1], [1, -1], [1, 1], [-1, 1]])


def trace_quads(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit four ``corners``, clockwise from the top left, to each run-length encoded mask.

    Runs are given as ``y``, ``x_first``, ``x_last``. A mask without four distinct corners falls back to its bounding
    box, with ``traced`` set to false.
    """

    def fit_batch(batch: pa.RecordBatch) -> list:
        return list(
            zip(
                *(
                    _fit_quad(outline.values.to_numpy().reshape(-1, 2))
                    for outline in batch["outline"]
                )
            )
        )

    grouped_runs = repartition_without_coalescing(runs_df, *keys).groupBy(*keys)
    outlines_df = grouped_runs.agg(
        F.sum(F.col("x_last") - F.col("x_first") + 1).alias("n_pixels"),
        F.flatten(F.collect_list(F.array("x_first", "y", "x_last", "y"))).alias(
            "outline"
        ),
    )
    quads_df = add_batch_columns(outlines_df, fit_batch, _QUAD_SCHEMA, drop=["outline"])
    return _summarize_quads(quads_df, keys)


def trace_largest_component(
    regions_df: DataFrame, probability_col: str, threshold: float = 0.5
) -> DataFrame:
    """Like :func:`trace_quads`, but for the largest connected component of the pixels above ``threshold``.

    ``probability_col`` must hold valid images. Using only the largest component keeps speckle noise and holes from
    affecting the corners. Other columns are preserved, and rows with no pixel above the threshold are dropped.
    """

    def fit_component(volume: np.ndarray) -> tuple:
        component = _find_largest_component(volume[0] > threshold)
        return len(component), *_fit_quad(component)

    def fit_batch(batch: pa.RecordBatch) -> list:
        return list(zip(*map(fit_component, iter_volumes(batch[probability_col]))))

    non_empty_df = regions_df.filter(
        F.array_max(F.col(probability_col).voxels) > threshold
    )
    quads_df = add_batch_columns(
        non_empty_df,
        fit_batch,
        f"n_pixels bigint, {_QUAD_SCHEMA}",
        drop=[probability_col],
    )
    return _summarize_quads(quads_df, regions_df.drop(probability_col).columns)


def _find_largest_component(mask: np.ndarray) -> np.ndarray:
    """Return the (x, y) coordinates of the pixels in the largest 4-connected component.

    Labels are propagated along rows and columns alternately until they converge.
    """
    labels = np.arange(mask.size).reshape(mask.shape)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        for inside, view in ((mask, labels), (mask.T, labels.T)):
            run_starts = np.diff(inside, prepend=False)[inside]
            view[inside] = np.minimum.reduceat(
                view[inside], np.flatnonzero(run_starts)
            )[np.cumsum(run_starts) - 1]
    return np.argwhere(labels == np.bincount(labels[mask]).argmax())[:, ::-1]


def _summarize_quads(quads_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    width, height = rectified_size(F.col("points"))
    return quads_df.withColumn("points", to_points("box")).select(
        *keys,
        "n_pixels",
        "traced",
        flatten_points(F.col("points")).alias("corners"),
        F.greatest(width, F.lit(1)).alias("flat_width"),
        F.greatest(height, F.lit(1)).alias("flat_height"),
    )


def _fit_quad(outline: np.ndarray) -> tuple[bool, list[list[int]]]:
    """Fit a quadrilateral to the points and return ``(traced, corners)``.

    Each pair of opposite corners is moved in turn to the points farthest from the other diagonal to increase the area.
    """
    points = outline[np.lexsort(outline.T)].astype(np.int64)
    quad = points[(points @ _DIAGONALS.T).argmax(axis=0)]
    for _ in range(2 * REFINEMENT_ITERATIONS):
        dx, dy = quad[2] - quad[0]
        offsets = points @ [dy, -dx]
        quad = np.array(
            [points[offsets.argmax()], quad[2], points[offsets.argmin()], quad[0]]
        )
    if len(set(map(tuple, quad))) < 4:
        return (
            False,
            np.where(_DIAGONALS < 0, points.min(axis=0), points.max(axis=0)).tolist(),
        )
    return True, np.roll(quad, -quad.sum(axis=1).argmin(), axis=0).tolist()
