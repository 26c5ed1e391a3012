"""Cross-lingual embedding alignment from a bilingual dictionary, and translation with the aligned embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.arrays import is_finite_nonzero_vector
from fitloom.functions.text import tokenize
from fitloom.models.least_squares import fit_linear_map, fit_procrustes
from fitloom.models.networks import DenseNetwork
from fitloom.operators.relational import union_tagged
from fitloom.operators.vectors.neighbours import cosine_top_k
from fitloom.operators.vectors.translation import (
    nearest_translations,
    precision_at_k,
    translate_words,
)
from fitloom.plans.lexicon import SOURCE, TARGET, VECTOR_WIDTH, word_list, word_vectors
from fitloom.plans.translation.corpus import SIDES, load_pairs, next_word_table
from fitloom.session import map_concurrently
from fitloom.sources.delimited import read_delimited, write_delimited
from fitloom.sources.word_vectors import read_word_vectors, write_word_vectors
from fitloom.storage import materialize, new_scratch_path

DICTIONARY_SCHEMA = "source string, target string, dict_split string"


def embedding_linear_map(
    spark: SparkSession, data_dir: str, intercept: bool = True
) -> DataFrame:
    """Fit a least-squares mapping from source to target vectors. The last row of the matrix is the intercept."""
    (layer,) = _train_linear_map(
        _join_dictionary_vectors(_load_dictionary(spark, data_dir), data_dir), intercept
    ).layers
    return _matrix_to_df(spark, np.vstack([layer.weights, layer.bias]))


def embedding_orthogonal_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an orthogonal Procrustes mapping from source to target vectors, preserving the angles between vectors."""
    (layer,) = _train_orthogonal_map(
        _join_dictionary_vectors(_load_dictionary(spark, data_dir), data_dir)
    ).layers
    return _matrix_to_df(spark, layer.weights)


def translation_precision_at_k(
    spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 5, 10)
) -> DataFrame:
    """Compute precision@k for the linear and orthogonal mappings on held-out dictionary pairs."""
    pairs = materialize(
        _join_dictionary_vectors(_load_dictionary(spark, data_dir), data_dir)
    )
    test_pairs = (
        _filter_split(pairs, "test")
        .select("source", "target", "x")
        .toDF("id", "neighbour", "vector")
    )
    targets = _load_usable_vectors(spark, data_dir, TARGET)
    trainers = {"linear": _train_linear_map, "orthogonal": _train_orthogonal_map}

    def evaluate_mapping(name: str) -> DataFrame:
        neighbours = nearest_translations(
            test_pairs.dropDuplicates(["id"]), targets, trainers[name](pairs), max(ks)
        )
        return precision_at_k(test_pairs, neighbours, ks)

    return union_tagged(map_concurrently(spark, evaluate_mapping, trainers), "mapping")


def translate_with_dictionary(
    spark: SparkSession, data_dir: str, dictionary_path: str, multiline: bool = True
) -> DataFrame:
    """Align the embeddings using the training pairs of a tab-separated dictionary, and translate the corpus."""
    dictionary = read_delimited(
        spark,
        dictionary_path,
        DICTIONARY_SCHEMA,
        sep="\t",
        header=False,
        multiline=multiline,
    )
    mapping = _train_orthogonal_map(_join_dictionary_vectors(dictionary, data_dir))
    neighbours = nearest_translations(
        *(_load_usable_vectors(spark, data_dir, lang) for lang in SIDES), mapping
    )
    translations = neighbours.select(
        F.col("id").alias("token"), F.col("neighbour").alias("translated")
    )
    next_words = next_word_table(spark, data_dir)
    return translate_words(
        load_pairs(spark, data_dir),
        "pair_id",
        tokenize(SOURCE),
        translations,
        next_words,
    )


def word_by_word_translation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the dictionary and translate each source sentence word by word, predicting unknown words from context."""
    output_dir = output_dir or new_scratch_path(spark, "dictionary")
    write_delimited(
        _load_dictionary(spark, data_dir), output_dir, sep="\t", header=False
    )
    return translate_with_dictionary(spark, data_dir, output_dir)


def search_vector_files(
    spark: SparkSession,
    input_path: str,
    rejected_path: str,
    width: int = VECTOR_WIDTH,
    k: int = 10,
) -> DataFrame:
    """Find each word's ``k`` nearest neighbours by cosine similarity in word2vec text files, excluding itself.

    Lines with the wrong number of values are written to ``rejected_path``.
    """
    words, rejected_lines = read_word_vectors(spark, input_path, width)
    rejected_lines.write.text(rejected_path)
    vectors = words.filter(is_finite_nonzero_vector("vector")).toDF("id", "vector")
    return cosine_top_k(vectors, vectors, k, exclude_self=True).withColumnRenamed(
        "id", "word"
    )


def word_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each language's vectors as gzipped text, and find each word's ten nearest neighbours in its language."""
    output_dir = output_dir or new_scratch_path(spark, "word-vectors")

    def export_and_search(lang: str) -> DataFrame:
        lang_dir = f"{output_dir}/{lang}"
        write_word_vectors(
            word_list(spark, data_dir, lang),
            "word",
            "word_vector",
            lang_dir,
            VECTOR_WIDTH,
        )
        return search_vector_files(spark, lang_dir, f"{lang_dir}-rejected")

    return union_tagged(map_concurrently(spark, export_and_search, SIDES), "lang")


def _load_usable_vectors(spark: SparkSession, data_dir: str, lang: str) -> DataFrame:
    return (
        word_vectors(spark, data_dir, lang)
        .filter(is_finite_nonzero_vector("vector"))
        .toDF("id", "vector")
    )


def _load_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    words = word_list(spark, data_dir, SOURCE)
    return words.select(
        F.col("word").alias("source"),
        F.explode("translations").alias("target"),
        "dict_split",
    )


def _join_dictionary_vectors(dictionary: DataFrame, data_dir: str) -> DataFrame:
    """Join source (``x``) and target (``y``) vectors to the dictionary, keeping only pairs where both are valid."""
    sources, targets = (
        _load_usable_vectors(dictionary.sparkSession, data_dir, lang) for lang in SIDES
    )
    return dictionary.join(sources.toDF("source", "x"), "source").join(
        targets.toDF("target", "y"), "target"
    )


def _filter_split(pairs: DataFrame, split: str) -> DataFrame:
    return pairs.filter(F.col("dict_split") == split)


def _train_linear_map(pairs: DataFrame, intercept: bool = True) -> DenseNetwork:
    return fit_linear_map(
        _filter_split(pairs, "train"), "x", "y", (VECTOR_WIDTH, VECTOR_WIDTH), intercept
    )


def _train_orthogonal_map(pairs: DataFrame) -> DenseNetwork:
    return fit_procrustes(_filter_split(pairs, "train"), "x", "y", VECTOR_WIDTH)


def _matrix_to_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    rows = ((*index, weight) for index, weight in np.ndenumerate(matrix))
    return create_local_df(spark, rows, "input_no int, output_no int, weight double")
