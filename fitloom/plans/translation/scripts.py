"""Deciphering messages in an unknown script with a language model fitted on the source training sentences."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.text import clean_text
from fitloom.operators.text.ciphers import char_accuracy
from fitloom.operators.text.unknown_scripts import GramScores
from fitloom.sources.delimited import read_delimited
from fitloom.sources.tables import load_table, repartition_small_scan

CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"


def load_plaintext_sentences(
    spark: SparkSession, data_dir: str, alphabet: str
) -> DataFrame:
    """Load source sentences as non-empty ``plain`` text: space-separated words that use only ``alphabet``."""
    pairs = repartition_small_scan(
        load_table(spark, data_dir, "sentence_pairs").select(
            "pair_id", "data_split", "src"
        ),
        "pair_id",
    )
    return (
        pairs.withColumn("plain", clean_text("src", "alphabet_words", alphabet))
        .filter("plain != ''")
        .drop("src")
    )


def decipher_messages(
    messages: DataFrame, sentences: DataFrame, alphabet: str, n: int
) -> DataFrame:
    """Add ``decoded`` and ``decoded_score`` to each ``coded`` message, using an n-gram model of the training split.

    If a ``plain`` column is present, it is used only to compute ``plain_score`` and ``accuracy``.
    """
    model = GramScores.fit(
        sentences.filter("data_split = 'train'"), "plain", f"{alphabet} ", n
    )
    decoded_df = messages.withColumn("decoded", model.decipher("coded")).withColumn(
        "decoded_score", model.score("decoded")
    )
    if "plain" not in messages.columns:
        return decoded_df
    return decoded_df.withColumns(
        {
            "plain_score": model.score("plain"),
            "accuracy": char_accuracy("plain", "decoded"),
        }
    )


def decipher_message_files(
    spark: SparkSession,
    data_dir: str,
    input_path: str,
    alphabet: str = CYRILLIC,
    n: int = 3,
    multiline: bool = True,
) -> DataFrame:
    """Decipher a CSV of ``message_id`` and ``coded``, where each message has its own symbols and cipher key."""
    messages = read_delimited(
        spark, input_path, "message_id bigint, coded string", multiline=multiline
    )
    return decipher_messages(
        messages, load_plaintext_sentences(spark, data_dir, alphabet), alphabet, n
    )
