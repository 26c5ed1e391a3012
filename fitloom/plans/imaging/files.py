"""Input loaders for the imaging jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.images import image_struct, is_valid_image
from fitloom.operators.images.preparation import pair_case_files
from fitloom.sources.tables import load_table, repartition_small_scan


def load_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load ``case_id``, ``kind`` and ``image`` for files of the given kinds. The image struct includes spacing and path."""
    files = repartition_small_scan(
        load_table(spark, data_dir, "image_files").filter(F.col("kind").isin(*kinds)),
        "case_id",
    )
    return files.select(
        "case_id", "kind", image_struct("spacing", "file_path").alias("image")
    )


def load_valid_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load files with :func:`load_files`, filtering out unreadable and truncated images."""
    return load_files(spark, data_dir, *kinds).filter(is_valid_image(F.col("image")))


def load_valid_cases(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load one row per case with an image column for each kind, set to null if the image is missing or invalid."""
    return pair_case_files(
        load_valid_files(spark, data_dir, *kinds),
        "case_id",
        "kind",
        kinds,
        F.col("image"),
    )
