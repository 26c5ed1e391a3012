"""Loaders for the word lists and word vectors used by text jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import is_finite_vector
from fitloom.sources.tables import load_table

SOURCE, TARGET = "src", "trg"
VECTOR_WIDTH = 25


def word_list(spark: SparkSession, data_dir: str, lang: str = TARGET) -> DataFrame:
    """Load the lexicon rows for one language."""
    return load_table(spark, data_dir, "lexicon").filter(F.col("lang") == lang)


def word_vectors(spark: SparkSession, data_dir: str, lang: str = TARGET) -> DataFrame:
    """Load a language's ``token`` and ``vector`` pairs, keeping only finite vectors of length ``VECTOR_WIDTH``."""
    valid_words = word_list(spark, data_dir, lang).filter(
        is_finite_vector("word_vector", VECTOR_WIDTH)
    )
    return valid_words.select(
        F.col("word").alias("token"), F.col("word_vector").alias("vector")
    )
