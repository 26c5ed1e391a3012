"""Training data for plate detection and OCR models, built from manual annotations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.quads import (
    bounding_box,
    flatten_points,
    is_point,
    is_quad,
    to_points,
)
from fitloom.functions.text import tokenize
from fitloom.operators.images.annotations import (
    CenterCrop,
    quad_geometry,
    rasterize_polygons,
)
from fitloom.operators.ordering import is_in_leading_fraction
from fitloom.operators.text.sequences import encode_sequences
from fitloom.operators.text.vocabulary import build_vocabulary, term_counts
from fitloom.sources.delimited import write_delimited
from fitloom.sources.tables import load_table, repartition_small_scan
from fitloom.sources.text_files import read_json_arrays, write_json_arrays
from fitloom.storage import materialize, new_scratch_path, store

ANNOTATION_SCHEMA = "photo_id bigint, file_name string, nums array<struct<box array<array<int>>, text string>>"
PLATE_KEY = ["photo_id", "plate_no"]
TRAIN_FRACTION = 0.8


def explode_plates(photos: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode photos into one row per annotation, with its ``plate_no``, ``box`` and ``text``."""
    plates = photos.select(
        "photo_id", *extra_columns, F.posexplode("nums").alias("plate_no", "plate")
    )
    return plates.select(*PLATE_KEY, *extra_columns, "plate.*")


def build_reader_samples(
    spark: SparkSession, input_path: str, alphabet_path: str
) -> DataFrame:
    """Build two OCR samples per plate from JSON annotation files: one for its polygon, one for its bounding box.

    Character IDs are assigned by training set frequency and start at 1, since 0 is the CTC blank. The vocabulary
    is saved to ``alphabet_path``.
    """
    photos = materialize(
        read_json_arrays(spark, input_path, ANNOTATION_SCHEMA).filter(
            F.col("nums").isNotNull()
        )
    )
    split = F.when(
        is_in_leading_fraction(photos, "photo_id", TRAIN_FRACTION), "train"
    ).otherwise("val")
    plates = explode_plates(photos.withColumn("data_split", split), "data_split")
    plates = plates.filter(F.col("text").isNotNull() & is_quad("box"))
    characters = tokenize("text", "characters", lower=False)
    counts = term_counts(plates.filter(F.col("data_split") == "train"), [], characters)
    alphabet = store(build_vocabulary(counts, first_id=1), alphabet_path)
    encoded = encode_sequences(
        plates, plates.columns, characters, alphabet, framed=False
    )
    points = to_points("box", least=0)
    return encoded.withColumn("boxed", F.explode(F.lit([False, True]))).select(
        *PLATE_KEY,
        "boxed",
        "data_split",
        F.when(F.col("boxed"), bounding_box(points))
        .otherwise(flatten_points(points))
        .alias("coords"),
        F.col("text").alias("plate_text"),
        F.col("ids").alias("seq"),
    )


def plate_training_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the annotations as JSON arrays, and build the OCR training samples from them."""
    output_dir = output_dir or new_scratch_path(spark, "plate-samples")
    photos = load_table(spark, data_dir, "car_photos").select(
        "photo_id", "file_name", "nums"
    )
    write_json_arrays(photos, f"{output_dir}/annotations")
    return build_reader_samples(
        spark, f"{output_dir}/annotations", f"{output_dir}/alphabet"
    )


def plate_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box, corner order and rectified size of each annotated plate."""
    return quad_geometry(
        explode_plates(load_table(spark, data_dir, "car_photos")), PLATE_KEY, "box"
    )


def plate_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterise each annotated plate into a pixel mask, encoded as horizontal runs."""
    photos = repartition_small_scan(
        load_table(spark, data_dir, "car_photos").drop("detections"), "photo_id"
    )
    plates = explode_plates(photos, "width", "height").filter(is_quad("box"))
    return rasterize_polygons(plates, PLATE_KEY, to_points("box"), "width", "height")


def landmark_crop_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 128,
    submitted_points: tuple[int, ...] = (0, 1, 2, 3),
) -> DataFrame:
    """Map each landmark to centre-crop coordinates, and map the resulting pixel back to photo coordinates.

    The restored ``submitted_points`` are written as CSV, one row per plate.
    """
    width, height = F.col("width"), F.col("height")
    photos = load_table(spark, data_dir, "car_photos").filter(
        (width > 0) & (height > 0)
    )
    plates = explode_plates(photos, "width", "height")
    crop = CenterCrop(width, height, size)

    def restore_coordinate(point: Column, axis: str) -> Column:
        return F.when(
            is_point(point),
            crop.to_photo(axis, crop.to_pixel(axis, point["xy".index(axis)])),
        )

    submission_columns = (
        restore_coordinate(F.get("box", i), axis).alias(f"point_{i}_{axis}")
        for i in submitted_points
        for axis in "xy"
    )
    write_delimited(
        plates.select(*PLATE_KEY, *submission_columns),
        output_dir or new_scratch_path(spark, "landmarks"),
    )
    point = F.col("point")
    return (
        plates.select("*", F.posexplode("box").alias("point_no", "point"))
        .filter(is_point(point))
        .select(
            *PLATE_KEY,
            "point_no",
            *(
                crop.to_crop(axis, point[i]).alias(f"crop_{axis}")
                for i, axis in enumerate("xy")
            ),
            *(
                restore_coordinate(point, axis).alias(f"restored_{axis}")
                for axis in "xy"
            ),
        )
    )
