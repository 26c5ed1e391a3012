"""Segmentation metrics and losses. Inputs have image columns ``prediction`` and ``truth`` of the same shape."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fitloom.functions.numbers import clip, sigmoid
from fitloom.operators.images.distances import squared_distance_transform
from fitloom.operators.images.volumes import iter_volumes
from fitloom.operators.joins import enrich, with_group_aggregates

THRESHOLD = 0.5
DICE_EPS = 1e-3
FOCAL_EPS = 1e-3
MAX_VOXEL_LOSS = 100.0


def group_voxels(pairs: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Explode each image pair into voxels and group them by ``keys``, for use with the aggregates below.

    Voxels are aggregated map-side, in the task that holds the pair.
    """
    zipped = F.arrays_zip(
        F.col("prediction.voxels").alias("p"), F.col("truth.voxels").alias("t")
    )
    voxels = pairs.select(*keys, F.inline(zipped))
    return voxels.select(
        *keys, F.col("p").cast("double"), (F.col("t") != 0).alias("marked")
    ).groupBy(*keys)


def overlap_scores() -> list[Column]:
    """Return aggregates for :func:`group_voxels`: Dice, precision and recall of the thresholded prediction."""
    predicted = F.col("p") > THRESHOLD
    actual = F.col("marked")
    n_overlap = F.count_if(predicted & actual)
    n_predicted = F.count_if(predicted)
    n_actual = F.count_if(actual)
    return [
        (2 * n_overlap / (n_predicted + n_actual + DICE_EPS)).alias("dice"),
        F.try_divide(n_overlap, n_predicted).alias("case_precision"),
        F.try_divide(n_overlap, n_actual).alias("case_recall"),
    ]


def mask_losses(from_logits: bool = False) -> list[Column]:
    """Return aggregates for :func:`group_voxels`: soft Dice, cross-entropy and focal loss, alone and combined."""
    p = sigmoid("p") if from_logits else clip("p", 0.0, 1.0)
    t = F.col("marked").cast("int")
    p_true = F.when(F.col("marked"), p).otherwise(1 - p)
    p_clipped = clip(p_true, FOCAL_EPS, 1 - FOCAL_EPS)
    soft_dice = 1 - (2 * F.sum(p * t) + 1) / (F.sum(p * p) + F.sum(t) + 1)
    cross_entropy = F.avg(F.least(-F.log(p_true), F.lit(MAX_VOXEL_LOSS)))
    focal = F.avg(-(1 - p_clipped) * (1 - p_clipped) * F.log(p_clipped))
    return [
        soft_dice.alias("soft_dice"),
        F.log(F.cosh(soft_dice)).alias("log_cosh_dice"),
        cross_entropy.alias("cross_entropy"),
        focal.alias("focal"),
        (soft_dice + cross_entropy).alias("dice_cross_entropy"),
        (soft_dice + focal).alias("dice_focal"),
    ]


def mask_overlap(pairs: DataFrame, case_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-case overlap scores, their unweighted group means and the Jaccard index of the mean Dice."""
    return with_group_aggregates(
        group_voxels(pairs, [case_col, *by]).agg(*overlap_scores()),
        by,
        mean_dice=F.avg("dice"),
        mean_precision=F.avg("case_precision"),
        mean_recall=F.avg("case_recall"),
        jaccard=F.avg("dice") / (2 - F.avg("dice")),
    )


def hausdorff(percentile: float = 95) -> Column:
    """Return a struct of both boundary sizes and ``hausdorff``, the larger directed percentile distance between them.

    Distances are in voxels and come from an exact distance transform, not from comparing pairs of boundary voxels.
    """

    def compute_distance(
        prediction: np.ndarray, truth: np.ndarray
    ) -> tuple[int, int, float | None]:
        edges = _get_boundary_voxels(prediction > THRESHOLD), _get_boundary_voxels(
            truth != 0
        )
        sizes = [int(edge.sum()) for edge in edges]
        if not all(sizes):
            return *sizes, None
        bbox = tuple(
            slice(indices.min(), indices.max() + 1)
            for indices in np.nonzero(edges[0] | edges[1])
        )
        distances = (
            np.sqrt(squared_distance_transform(target[bbox])[source[bbox]])
            for source, target in (edges, edges[::-1])
        )
        return *sizes, max(
            np.percentile(directed, percentile) for directed in distances
        )

    @F.arrow_udf("struct<predicted_edge bigint, true_edge bigint, hausdorff double>")
    def hausdorff_udf(predictions: pa.Array, truths: pa.Array) -> pa.Array:
        fields = {
            "predicted_edge": pa.int64(),
            "true_edge": pa.int64(),
            "hausdorff": pa.float64(),
        }
        return pa.array(
            map(compute_distance, iter_volumes(predictions), iter_volumes(truths)),
            pa.struct(fields),
        )

    return hausdorff_udf("prediction", "truth")


def baseline_advantage(
    scores: DataFrame, baseline: DataFrame, case_col: str
) -> DataFrame:
    """Compute each case's gain in ``dice`` and ``hausdorff`` over a baseline. Missing baseline scores default to 0.

    ``loss`` is the self-critical loss: the negated mean Dice gain times the mean ``focal`` loss.
    """
    lookup = baseline.select(
        case_col,
        F.col("dice").alias("baseline_dice"),
        F.col("hausdorff").alias("baseline_distance"),
    )
    gains = enrich(
        scores, lookup, case_col, {"baseline_dice": 0.0, "baseline_distance": 0.0}
    ).withColumns(
        {
            "advantage": F.col("dice") - F.col("baseline_dice"),
            "distance_advantage": F.col("baseline_distance") - F.col("hausdorff"),
        }
    )
    with_loss = with_group_aggregates(gains, loss=-F.avg("advantage") * F.avg("focal"))
    return with_loss.select(
        case_col, "dice", "baseline_dice", "advantage", "distance_advantage", "loss"
    )


def _get_boundary_voxels(region: np.ndarray) -> np.ndarray:
    """Return a mask of the region's voxels that have a face-adjacent neighbour outside the region."""
    padded = np.pad(region, 1)
    neighbours = [
        np.roll(padded, step, axis)[1:-1, 1:-1, 1:-1]
        for axis in range(3)
        for step in (-1, 1)
    ]
    return region & ~np.all(neighbours, axis=0)
