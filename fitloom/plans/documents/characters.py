"""Character-level language modelling: n-gram counts, text scoring and training windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.text import clean_text
from fitloom.operators.text import characters
from fitloom.plans.documents.terms import load_documents
from fitloom.plans.rentals.tables import load_distinct_reviews
from fitloom.sources.state import write_state
from fitloom.storage import new_scratch_path


def load_plaintext_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each document as ``plain`` text, keeping only words of the letters a-z, separated by single spaces."""
    return load_documents(spark, data_dir).select(
        "doc_id", clean_text("text", "alphabet_words").alias("plain")
    )


def char_ngram_counts(spark: SparkSession, data_dir: str, max_n: int = 5) -> DataFrame:
    """Count character n-grams in the cleaned corpus, including spaces, for use as a language model in decoding."""
    return characters.char_ngram_counts(
        load_plaintext_documents(spark, data_dir), "plain", range(1, max_n + 1)
    )


def ngram_text_score(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Score each review's similarity to the corpus using the corpus counts of its character n-grams."""
    counts = characters.char_ngram_counts(
        load_plaintext_documents(spark, data_dir), "plain", [n]
    )
    reviews = load_distinct_reviews(spark, data_dir, "comment_text")
    return characters.ngram_score(
        reviews, "review_id", clean_text("comment_text", "alphabet_words"), counts, n
    )


def character_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Build training windows for next-character prediction, and save the alphabet in ID order for decoding."""
    docs = load_documents(spark, data_dir)
    text = F.lower("text")
    alphabet = characters.Alphabet.fit(docs, text)
    write_state(
        spark,
        {"characters": alphabet.characters},
        output_dir or new_scratch_path(spark, "alphabet"),
    )
    return characters.next_character_windows(
        docs, "doc_id", text, alphabet, length, seed
    )
