"""Preprocessing for RGB photos and their masks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.images import WHITE, overlay_mask
from fitloom.operators.images.denoising import bilateral, kuwahara, to_grayscale
from fitloom.operators.images.intensity import rescale_intensity
from fitloom.operators.images.preparation import ChannelStatistics, augment
from fitloom.operators.images.resampling import split_halves, warp
from fitloom.plans.imaging.files import load_valid_cases, load_valid_files

PHOTO_KINDS = ("photo", "photo_mask")
RGB_CHANNELS = 3


def photo_normalize(
    spark: SparkSession,
    data_dir: str,
    means: tuple[float, ...] = (),
    stds: tuple[float, ...] = (),
) -> DataFrame:
    """Standardize each RGB channel using the given statistics, or statistics computed over all photos if omitted."""
    image = F.col("image")
    photos = load_valid_files(spark, data_dir, "photo").filter(image.nz == RGB_CHANNELS)
    statistics = (
        ChannelStatistics(list(means), list(stds))
        if means
        else ChannelStatistics.fit(photos, image)
    )
    return photos.select(
        "case_id",
        F.lit(statistics.means).cast("array<double>").alias("channel_means"),
        F.lit(statistics.stds).cast("array<double>").alias("channel_stds"),
        statistics.normalize(image).alias("pixels"),
    )


def paired_photo_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split side-by-side photos into a target (left) and an input (right) scaled to [-1, 1], for image-to-image training."""

    def normalize_pixels(image_col: str) -> Column:
        return F.transform(
            f"{image_col}.voxels", lambda value: value / (WHITE / 2) - 1
        ).alias(f"{image_col}_pixels")

    photos = load_valid_files(spark, data_dir, "photo").filter(F.col("image.nx") >= 2)
    halves = photos.select("case_id", *split_halves(F.col("image"))).toDF(
        "case_id", "target", "input"
    )
    return halves.select(
        "case_id",
        F.col("target.nx").alias("half_width"),
        normalize_pixels("target"),
        normalize_pixels("input"),
    )


def photo_mask_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a mask overlay and a contrast-stretched version of each photo for visual inspection."""
    blended = overlay_mask(F.col("photo"), F.col("photo_mask")).alias("blended")
    return load_masked_photos(spark, data_dir).select(
        "case_id", blended, rescale_intensity(F.col("photo")).voxels.alias("stretched")
    )


def photo_resize_rotate(
    spark: SparkSession,
    data_dir: str,
    size: int = 32,
    degrees: float = 30.0,
    zoom: float = 1.0,
    shift: tuple[float, ...] = (0.0, 0.0),
) -> DataFrame:
    """Apply the same resize and rotation to photos and their masks."""
    warped = warp(
        F.col("image"),
        F.col("kind") == "photo_mask",
        (size, size),
        degrees,
        zoom,
        shift,
    )
    return load_valid_files(spark, data_dir, *PHOTO_KINDS).select(
        "case_id", "kind", warped.voxels.alias("pixels")
    )


def photo_augment(
    spark: SparkSession, data_dir: str, copies: int = 4, seed: int = 0
) -> DataFrame:
    """Augment photos with random flips, transposes, gamma and noise, keeping each mask aligned with its photo."""
    return augment(
        load_masked_photos(spark, data_dir),
        "case_id",
        "photo",
        "photo_mask",
        copies,
        seed=seed,
    )


def photo_denoise(
    spark: SparkSession,
    data_dir: str,
    spatial_width: float = 15.0,
    grey_width: float = 0.08,
    radius: int = 2,
) -> DataFrame:
    """Convert photos to grayscale, and separately apply a bilateral filter and a Kuwahara filter of the given ``radius``."""
    image, grayscale = F.col("image"), F.col("grey")
    photos = load_valid_files(spark, data_dir, "photo").filter(
        (image.nz == RGB_CHANNELS) & (F.least(image.nx, image.ny) > radius)
    )
    return photos.withColumn("grey", to_grayscale(image)).select(
        "case_id",
        bilateral(grayscale, spatial_width, grey_width).voxels.alias("bilateral"),
        kuwahara(grayscale, radius).voxels.alias("kuwahara"),
    )


def load_masked_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cases that have a valid RGB ``photo`` and a single-channel ``photo_mask`` of the same size."""
    photo, mask = map(F.col, PHOTO_KINDS)
    has_compatible_shapes = (
        (photo.nz == RGB_CHANNELS)
        & (mask.nz == 1)
        & (photo.nx == mask.nx)
        & (photo.ny == mask.ny)
    )
    return load_valid_cases(spark, data_dir, *PHOTO_KINDS).filter(has_compatible_shapes)
