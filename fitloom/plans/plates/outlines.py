"""Cropping and perspective correction of detected plates for OCR."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.images import is_valid_image
from fitloom.operators.images.outlines import trace_largest_component, trace_quads
from fitloom.operators.images.resampling import correct_perspective
from fitloom.plans.plates.annotations import PLATE_KEY
from fitloom.session import repartition_without_coalescing
from fitloom.sources.tables import load_table, repartition_small_scan


def extract_plates(masks: DataFrame, regions: DataFrame) -> DataFrame:
    """Fit a quadrilateral to each plate's mask, and extract a perspective-corrected ``crop`` at its rectified size.

    ``masks`` holds horizontal runs, as returned by ``plate_masks``. ``regions`` holds an ``image`` of the area
    around each plate, and that area's origin in photo coordinates as ``left`` and ``top``.
    """
    origin = F.array("left", "top")
    local_corners = F.transform("corners", lambda coord, i: coord - origin[i % 2])
    crop = correct_perspective(
        F.col("image"), local_corners, F.col("flat_width"), F.col("flat_height")
    )
    quads = trace_quads(masks, PLATE_KEY)
    joined = repartition_without_coalescing(quads, *PLATE_KEY).join(
        repartition_without_coalescing(regions, *PLATE_KEY).hint("merge"), PLATE_KEY
    )
    return joined.select(*quads.columns, crop.voxels.cast("array<float>").alias("crop"))


def plate_region_crops(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Fit a quadrilateral to each region's predicted mask, and extract a perspective-corrected crop of the plate.

    Corner coordinates are relative to the region. Invalid regions and those with an empty mask are dropped.
    """

    def to_image_struct(column: str) -> Column:
        return F.struct(
            "nx",
            "ny",
            F.lit(1).alias("nz"),
            F.col(column).cast("array<float>").alias("voxels"),
        )

    regions = repartition_small_scan(
        load_table(spark, data_dir, "plate_regions"), "region_id"
    ).select(
        "region_id",
        "photo_id",
        "detection_no",
        to_image_struct("pixels").alias("image"),
        to_image_struct("mask_probs").alias("mask"),
    )
    quads = trace_largest_component(
        regions.filter(is_valid_image(F.col("image")) & is_valid_image(F.col("mask"))),
        "mask",
        threshold,
    )
    crop = correct_perspective(
        F.col("image"), F.col("corners"), F.col("flat_width"), F.col("flat_height")
    )
    return quads.withColumn("crop", crop.voxels.cast("array<float>")).drop("image")
