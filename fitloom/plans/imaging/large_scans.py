"""Tiled scan resampling, so that neither the input nor the output volume has to fit in a single task's memory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.images.tiled import (
    TILE_SIDE,
    VoxelMap,
    split_into_tiles,
    resample_tiles,
)
from fitloom.plans.imaging.scans import load_scans_with_spacing
from fitloom.sources.image_files import read_nifti_tiles
from fitloom.storage import store


def scan_resample_tiles(
    spark: SparkSession,
    data_dir: str,
    millimetres: float = 1.0,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Resample scans and masks to isotropic spacing, returning tiles with their ``origin`` and the new volume ``shape``."""
    scans = load_scans_with_spacing(spark, data_dir).select(
        "case_id", "kind", "image.spacing", "image"
    )
    return _resample_isotropic(
        split_into_tiles(scans, tile_side),
        ["case_id", "kind"],
        F.col("kind") == "mask",
        millimetres,
        tile_side,
    )


def resample_scan_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    millimetres: float = 1.0,
    mask_pattern: str = "(?i)mask[^/]*$",
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Resample NIfTI files of any size to isotropic spacing, and write them as a table of tiles.

    A file is treated as a mask if its path matches ``mask_pattern``. Files without spacing metadata keep their voxels unchanged.
    """
    tiles = read_nifti_tiles(spark, input_path, tile_side**3)
    tiles_with_spacing = tiles.withColumn(
        "spacing", F.coalesce("spacing", F.lit([millimetres] * 3))
    )
    return store(
        _resample_isotropic(
            tiles_with_spacing,
            ["path"],
            F.col("path").rlike(mask_pattern),
            millimetres,
            tile_side,
        ),
        output_dir,
    )


def _resample_isotropic(
    tiles: DataFrame,
    keys: list[str],
    is_mask: Column,
    millimetres: float,
    tile_side: int,
) -> DataFrame:
    resampled = resample_tiles(
        tiles,
        keys,
        is_mask,
        VoxelMap.spaced,
        F.col("spacing"),
        F.lit(millimetres),
        side=tile_side,
    )
    return resampled.select(*keys, "shape", "origin", "image.*")
