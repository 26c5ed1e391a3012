"""Ensembling and evaluation of the probability volumes produced by segmentation networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import array_sum
from fitloom.functions.images import AXES, image_shape
from fitloom.functions.scores import threshold_labels
from fitloom.operators.aggregates import ensemble_scores
from fitloom.operators.images.segmentation import (
    THRESHOLD,
    baseline_advantage,
    group_voxels,
    hausdorff,
    mask_losses,
    mask_overlap,
    overlap_scores,
)
from fitloom.plans.imaging.files import load_valid_cases, load_valid_files
from fitloom.storage import new_scratch_path, store

BASELINE, CANDIDATE = MODELS = ("prob_a", "prob_b")


def segmentation_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the models' probabilities per case and threshold them. The masks are saved with shape and spacing."""
    files = load_valid_files(spark, data_dir, *MODELS).select("case_id", "image.*")
    shape = F.struct(*AXES)
    metadata_aggs = (
        F.min(shape).alias("shape"),
        F.max(shape).alias("largest"),
        F.max("spacing").alias("spacing"),
    )
    averaged = ensemble_scores(files, ["case_id"], "voxels", *metadata_aggs).filter(
        F.col("shape") == F.col("largest")
    )
    masks = averaged.select(
        "case_id",
        "n_models",
        "shape.*",
        "spacing",
        threshold_labels("voxels", THRESHOLD).alias("predicted_mask"),
    )
    masks_with_counts = masks.withColumn(
        "n_foreground", array_sum("predicted_mask").cast("long")
    )
    return store(
        masks_with_counts, output_dir or new_scratch_path(spark, "predicted-masks")
    ).drop("spacing")


def segmentation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Dice, precision and recall per case and model, along with per-model means."""
    return mask_overlap(
        _load_predictions(spark, data_dir, *MODELS), "case_id", by=["model"]
    )


def segmentation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute soft Dice, cross-entropy, focal and combined losses per case and model."""
    return group_voxels(
        _load_predictions(spark, data_dir, *MODELS), ["case_id", "model"]
    ).agg(*mask_losses())


def segmentation_hausdorff(
    spark: SparkSession, data_dir: str, percentile: float = 95
) -> DataFrame:
    """Compute the Hausdorff distance between predicted and ground-truth boundaries per case and model."""
    distances = _load_predictions(spark, data_dir, *MODELS).withColumn(
        "edges", hausdorff(percentile)
    )
    return distances.select("case_id", "model", "edges.*")


def segmentation_advantage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the baseline model's scores per case, and measure the candidate model's improvement over them."""

    def evaluate_model(model: str) -> DataFrame:
        pairs = _load_predictions(spark, data_dir, model).withColumn(
            "hausdorff", hausdorff().hausdorff
        )
        return group_voxels(pairs, ["case_id", "hausdorff"]).agg(
            *overlap_scores(), *mask_losses()
        )

    baseline = evaluate_model(BASELINE).select("case_id", "dice", "hausdorff")
    stored = store(baseline, output_dir or new_scratch_path(spark, "baseline-scores"))
    return baseline_advantage(
        evaluate_model(CANDIDATE).select("case_id", "dice", "hausdorff", "focal"),
        stored,
        "case_id",
    )


def _load_predictions(spark: SparkSession, data_dir: str, *models: str) -> DataFrame:
    """Load one row per case and model where ``prediction`` matches the shape of the ground-truth mask ``truth``."""
    predictions = F.array(
        *(
            F.struct(F.lit(model).alias("model"), F.col(model).alias("prediction"))
            for model in models
        )
    )
    cases = load_valid_cases(spark, data_dir, "mask", *models).filter(
        F.col("mask").isNotNull()
    )
    pairs = cases.select("case_id", F.col("mask").alias("truth"), F.inline(predictions))
    return pairs.filter(image_shape(F.col("prediction")) == image_shape(F.col("truth")))
