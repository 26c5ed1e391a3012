"""Preprocessing of CT and PET volumes and their masks for a segmentation network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import is_finite_vector
from fitloom.functions.draws import Draws
from fitloom.functions.images import (
    AXES,
    is_valid_image,
    image_shape,
    stack_channels,
    window_intensity,
)
from fitloom.operators.images.intensity import adjust_gamma, z_score
from fitloom.operators.images.preparation import (
    sample_foreground_patches,
    pair_case_files,
)
from fitloom.operators.images.resampling import change_spacing, reindex, rotate
from fitloom.plans.imaging.files import load_files, load_valid_cases, load_valid_files
from fitloom.storage import new_scratch_path, store

SCAN_KINDS = ("ct", "pt", "mask")


def scan_case_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group files by case, assign a validation ``status``, and stack the normalised CT and PET channels.

    Invalid cases are flagged in ``status`` instead of raising an error. Cases are written with their masks,
    partitioned by ``usable`` and ``data_split``.
    """
    cases = pair_case_files(
        load_files(spark, data_dir, *SCAN_KINDS),
        "case_id",
        "kind",
        SCAN_KINDS,
        F.col("image"),
    )
    ct, pt, mask = map(F.col, SCAN_KINDS)
    status = (
        F.when(ct.isNull() | pt.isNull(), "incomplete")
        .when(
            ~is_valid_image(ct)
            | ~is_valid_image(pt)
            | (mask.isNotNull() & ~is_valid_image(mask)),
            "unreadable",
        )
        .when(
            (image_shape(ct) != image_shape(pt))
            | (mask.isNotNull() & (image_shape(ct) != image_shape(mask))),
            "mismatch",
        )
        .when(mask.isNull(), "unlabelled")
        .otherwise("ok")
    )
    is_usable = F.col("status").isin("ok", "unlabelled")
    validated = cases.withColumn("status", status).withColumn(
        "uptake", z_score(F.when(is_usable, pt))
    )
    prepared = validated.select(
        "case_id",
        *(F.col(kind).file_path.alias(f"{kind}_path") for kind in SCAN_KINDS),
        "status",
        F.when(
            is_usable,
            stack_channels(window_intensity(ct.voxels), F.col("uptake.voxels")),
        ).alias("stacked"),
        *(ct[axis].alias(axis) for axis in AXES),
        mask.voxels.alias("mask"),
        is_usable.alias("usable"),
        F.regexp_extract(ct.file_path, r"^([^/\\]*)[/\\]", 1).alias("data_split"),
    )
    stored = store(
        prepared,
        output_dir or new_scratch_path(spark, "scan-cases"),
        partition_by=["usable", "data_split"],
    )
    return stored.drop(*AXES, "mask", "usable", "data_split")


def load_scans_with_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid scans and masks that have a finite, positive voxel spacing."""
    spacing = F.col("image.spacing")
    return load_valid_files(spark, data_dir, *SCAN_KINDS).filter(
        is_finite_vector(spacing, 3) & (F.array_min(spacing) > 0)
    )


def scan_resample(
    spark: SparkSession, data_dir: str, millimetres: float = 1.0
) -> DataFrame:
    """Resample scans and masks from their native spacing to isotropic voxels."""
    resampled = change_spacing(
        F.col("image"), F.col("image.spacing"), F.col("kind") == "mask", millimetres
    )
    return (
        load_scans_with_spacing(spark, data_dir)
        .withColumn("image", resampled)
        .select("case_id", "kind", "image.*")
    )


def scan_gamma(spark: SparkSession, data_dir: str, gamma: float = 2.0) -> DataFrame:
    """Return two gamma-corrected variants of each PET volume: standard, and inverted with statistics preserved."""
    return load_valid_files(spark, data_dir, "pt").select(
        "case_id",
        adjust_gamma(F.col("image"), gamma).voxels.alias("adjusted"),
        adjust_gamma(F.col("image"), gamma, invert=True, keep_stats=True).voxels.alias(
            "inverted"
        ),
    )


def scan_flip_crop_pad(
    spark: SparkSession,
    data_dir: str,
    mirror: str = "x",
    axes: str = "yxz",
    shape: tuple[int, ...] = (16, 14, 10),
) -> DataFrame:
    """Flip and transpose scans and masks identically, then crop or pad the end of each axis to match ``shape``."""
    if sorted(axes) != list("xyz"):
        raise ValueError(f"The axes must be an order of x, y and z, not {axes!r}.")
    flips = [axis in mirror for axis in "xyz"]
    axis_order = ["xyz".index(axis) for axis in axes]
    transformed = reindex(F.col("image"), flips, axis_order, shape=shape).voxels.cast(
        "array<float>"
    )
    return load_valid_files(spark, data_dir, *SCAN_KINDS).select(
        "case_id", "kind", transformed.alias("voxels")
    )


def scan_augment(
    spark: SparkSession, data_dir: str, max_degrees: float = 45.0, seed: int = 0
) -> DataFrame:
    """Augment each scan and mask for one training epoch with random flips, then rotations about its centre.

    Each axis has a 0.5 probability of a flip and of a rotation. Random values are keyed on ``case_id``, so the
    files of a case stay aligned without a join.
    """
    draws = Draws(seed, "case_id")

    def sample_angle(axis: str) -> Column:
        angle = draws.uniform(f"angle/{axis}", -max_degrees, max_degrees)
        return F.when(draws.chance(f"turn/{axis}", 0.5), angle).otherwise(0.0)

    flips = F.array(*(draws.chance(f"flip/{axis}", 0.5) for axis in "xyz"))
    params = {"flips": flips, "degrees": F.array(*map(sample_angle, "xyz"))}
    rotated = rotate(
        F.col("image"), F.col("kind") == "mask", F.col("degrees"), F.col("flips")
    )
    files = load_valid_files(spark, data_dir, *SCAN_KINDS).withColumns(params)
    return files.withColumn("image", rotated).select(
        "case_id", "kind", *params, "image.*"
    )


def scan_foreground_patches(
    spark: SparkSession,
    data_dir: str,
    size: tuple[int, ...] = (8, 8, 4),
    foreground_prob: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample one patch from each CT scan and its mask, targeting foreground with probability ``foreground_prob``."""
    cases = load_valid_cases(spark, data_dir, "ct", "mask").filter(
        image_shape(F.col("ct")) == image_shape(F.col("mask"))
    )
    return sample_foreground_patches(
        cases, "case_id", ["ct", "mask"], "mask", size, foreground_prob, seed
    )
