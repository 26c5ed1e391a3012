"""Building and reading full movie scripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.aggregates import concat_text
from fitloom.sources.tables import load_table
from fitloom.sources.text_files import read_lines


def group_text_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's dialogues into one document, ordered by dialogue ID."""
    return concat_text(
        load_table(spark, data_dir, "dialogues"),
        "movie_id",
        "dialogue",
        ["dialogue_id"],
    )


def read_script_files(
    spark: SparkSession, input_dir: str, skip_head: int = 0, skip_tail: int = 0
) -> DataFrame:
    """Read numbered lines from files named ``<movie_id>.txt``, skipping each file's header and footer."""
    movie_id = (
        F.regexp_extract("file", r"/(-?[0-9]+)\.txt$", 1)
        .try_cast("long")
        .alias("movie_id")
    )
    return read_lines(spark, input_dir, skip_head, skip_tail).select(
        movie_id, "line_no", "line"
    )
