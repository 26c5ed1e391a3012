"""Decoding of raw detector and OCR scores into plate text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import let_many, is_finite_vector
from fitloom.functions.numbers import is_finite
from fitloom.functions.scores import ctc_decode
from fitloom.session import run_concurrently
from fitloom.sources.delimited import write_delimited
from fitloom.sources.tables import load_table, repartition_small_scan
from fitloom.storage import materialize, new_scratch_path

# The OCR classes that follow the CTC blank: the digits and the letters allowed on plates.
PLATE_ALPHABET = "0123456789ABCEHKMOPTXY"
NUM_FRAMES = 16
BBOX_FIELDS = ("x_min", "y_min", "x_max", "y_max")


def plate_reading(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = 0.93,
) -> DataFrame:
    """Decode each photo's plate detections that score above ``min_score``, ordered from left to right.

    Their ``boxes`` are written as nested JSON and the decoded text as a CSV ``submission``.
    """
    output_dir = output_dir or new_scratch_path(spark, "plate-reading")
    photos = (
        load_table(spark, data_dir, "car_photos")
        .select("file_name", "detections")
        .dropna(subset="detections")
    )
    confident_detections = F.filter(
        "detections", lambda found: is_finite(found.score) & (found.score > min_score)
    )
    plates = F.sort_array(F.transform(confident_detections, _decode_plate)).alias(
        "plates"
    )
    decoded = materialize(
        repartition_small_scan(photos, "file_name").select("file_name", plates)
    )
    texts = decoded.select(
        "file_name",
        F.array_size("plates").alias("n_plates"),
        F.array_join("plates.text", " ").alias("plates_string"),
    )
    run_concurrently(
        spark,
        lambda: decoded.select(
            "file_name", F.col("plates.box").alias("boxes")
        ).write.json(f"{output_dir}/boxes"),
        lambda: write_delimited(texts.drop("n_plates"), f"{output_dir}/submission"),
    )
    return texts


def _decode_plate(found: Column, position: Column) -> Column:
    """Return a detection's sort key, box and text, summing the OCR scores of its bounding-box and rectified crops."""

    def nullify_invalid(frames: Column) -> Column:
        all_frames_valid = F.forall(
            frames, lambda frame: is_finite_vector(frame, len(PLATE_ALPHABET) + 1)
        )
        return F.when(
            (F.array_size(frames) == NUM_FRAMES) & all_frames_valid,
            frames.cast("array<array<double>>"),
        )

    def decode(scores: Column) -> Column:
        summed_scores = F.zip_with(
            scores.box,
            scores.quad,
            lambda left, right: F.zip_with(left, right, F.try_add),
        )
        return ctc_decode(
            F.coalesce(summed_scores, scores.box, scores.quad), PLATE_ALPHABET
        )

    return F.struct(
        F.struct(
            found.x_min.isNull().alias("last"),
            found.x_min.alias("x"),
            position.alias("position"),
        ).alias("order"),
        F.struct(*(found[field].alias(field) for field in BBOX_FIELDS)).alias("box"),
        let_many(
            decode,
            box=nullify_invalid(found.box_frames),
            quad=nullify_invalid(found.quad_frames),
        ).alias("text"),
    )
