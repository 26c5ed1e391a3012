"""Breaking substitution ciphers with a language model fitted on the document corpus.

The ``coded`` column holds ciphertext made of letters and spaces, with a separate key for each row. If a
``plain`` column with the plaintext is present, it is used only to compute the decoding ``accuracy``.
"""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.draws import Draws
from fitloom.functions.text import substitute_chars
from fitloom.operators.text.ciphers import (
    GramModel,
    char_accuracy,
    frequency_decode,
    random_key,
    refine_key,
)
from fitloom.plans.documents.characters import load_plaintext_documents
from fitloom.sources.delimited import read_delimited

ALPHABET = string.ascii_lowercase + " "


def decode_by_frequency(texts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Decode each text by frequency analysis against the corpus, once with unigrams and once with bigrams (``n``)."""
    model = GramModel.fit(corpus, "plain", ALPHABET)
    return _with_char_accuracy(
        frequency_decode(
            texts.withColumn("n", F.explode(F.lit([1, 2]))), "coded", "n", model
        )
    )


def decode_by_key_search(texts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Recover each text's key by hill climbing, swapping symbols while bigram similarity to the corpus improves."""
    return _with_char_accuracy(
        refine_key(texts, "coded", GramModel.fit(corpus, "plain", ALPHABET))
    )


def enciphered_documents(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Encrypt each cleaned document with its own random ``key`` to generate test data for decoders."""
    docs_with_keys = load_plaintext_documents(spark, data_dir).withColumn(
        "key", random_key(ALPHABET, Draws(seed, "doc_id"))
    )
    return docs_with_keys.select(
        "doc_id",
        "key",
        substitute_chars("plain", ALPHABET, F.col("key")).alias("coded"),
    )


def break_cipher_files(
    spark: SparkSession, data_dir: str, input_path: str, use_key_search: bool = True
) -> DataFrame:
    """Decode a CSV with ``text_id`` and ``coded`` columns, using either key search or frequency analysis alone."""
    texts = read_delimited(
        spark, input_path, "text_id bigint, coded string", multiline=False
    ).fillna("")
    return (decode_by_key_search if use_key_search else decode_by_frequency)(
        texts, load_plaintext_documents(spark, data_dir)
    )


def _with_char_accuracy(decoded: DataFrame) -> DataFrame:
    if "plain" not in decoded.columns:
        return decoded
    return decoded.withColumn("accuracy", char_accuracy("plain", "decoded"))
