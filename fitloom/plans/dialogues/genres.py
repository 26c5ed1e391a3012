"""Dialogue genre classification using term counts, TF-IDF or document embeddings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.draws import Draws
from fitloom.models.document_vectors import DocumentVectors
from fitloom.models.logistic import fit_logistic
from fitloom.models.text_classifier import TextClassifier, with_term_vectors
from fitloom.operators.joins import with_group_aggregates
from fitloom.operators.metrics import accuracy
from fitloom.operators.text.vocabulary import build_vocabulary
from fitloom.operators.text.weights import TfIdf
from fitloom.plans.dialogues.cleaning import (
    MAX_DF,
    MIN_DF,
    clean_words,
    cleaned_dialogues,
    count_terms,
)
from fitloom.sources.delimited import write_delimited
from fitloom.storage import materialize, new_scratch_path

VECTOR_SIZE = 100
# The learned embeddings have small norms, so their classifier uses very weak regularization.
VECTOR_REG_PARAM = 1e-5


def label_and_split_dialogues(
    cleaned: DataFrame, holdout: float, seed: int
) -> DataFrame:
    """Sample a genre ``label`` and a ``role`` (fit or holdout) for each training dialogue; keep test rows unlabelled."""
    draws = Draws(seed, "dialogue_id")
    split = F.col("data_split")
    label = F.when(split == "train", draws.element("label", "genre_list"))
    sampled_role = draws.category("role", {"holdout": holdout, "fit": 1 - holdout})
    role = F.when(split == "test", "test").when(label.isNotNull(), sampled_role)
    return cleaned.select(
        "dialogue_id", role.alias("role"), label.alias("label"), "clean_text"
    ).dropna(subset="role")


def genre_count_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Predict genres from term counts, and write the test predictions as CSV."""
    dialogues = label_and_split_dialogues(cleaned_dialogues(spark, data_dir), 0.2, seed)
    counts = count_terms(dialogues, ["dialogue_id", "role"], fold=False)
    return _classify(dialogues, counts, counts, "term_count", output_dir)


def genre_tfidf_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Predict genres from smoothed, L2-normalized TF-IDF weights, and write the test predictions as CSV."""
    dialogues = label_and_split_dialogues(cleaned_dialogues(spark, data_dir), 0.2, seed)
    counts = count_terms(dialogues, ["dialogue_id", "role"], fold=True)
    tfidf = TfIdf.fit(
        counts.filter(_is_fit_row()),
        dialogues.filter(_is_fit_row()).count(),
        "smooth",
        MIN_DF,
        MAX_DF,
    )
    return _classify(
        dialogues, counts, tfidf.transform(counts, "dialogue_id"), "weight", output_dir
    )


def genre_vector_classifier(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Learn an unsupervised embedding for each training dialogue, and predict its genre from that embedding."""
    dialogues = label_and_split_dialogues(
        cleaned_dialogues(spark, data_dir), 0.3, seed
    ).filter(F.col("role") != "test")
    docs = dialogues.withColumn("tokens", clean_words()).drop("clean_text")
    embedding_model = DocumentVectors.fit(
        docs, "dialogue_id", size=VECTOR_SIZE, seed=seed
    )
    embeddings = materialize(embedding_model.transform(docs).drop("tokens"))
    model = fit_logistic(
        embeddings.filter(_is_fit_row()),
        "doc_vector",
        "label",
        VECTOR_SIZE,
        penalty=VECTOR_REG_PARAM,
        tolerance=1e-6,
    )
    predictions = embeddings.withColumn(
        "predicted", model.classes.likeliest(model.probabilities("doc_vector"))
    )
    # Recomputing the predictions is cheaper than materializing a second copy of all embeddings.
    return _with_accuracy(predictions, is_saved=True)


def _classify(
    dialogues: DataFrame,
    counts: DataFrame,
    terms: DataFrame,
    value: str,
    output_dir: str | None,
) -> DataFrame:
    vocabulary = materialize(
        build_vocabulary(counts.filter(_is_fit_row()), min_df=MIN_DF)
    )
    vectors = materialize(
        with_term_vectors(
            dialogues.drop("clean_text"), "dialogue_id", terms, value, vocabulary
        )
    )
    classifier = TextClassifier.fit(
        vectors.filter(_is_fit_row()), "dialogue_id", "label", vocabulary.count()
    )
    scored = _with_accuracy(classifier.transform(vectors).drop("probabilities"))
    submission = scored.filter(F.col("role") == "test").select(
        "dialogue_id", "predicted"
    )
    write_delimited(
        submission, output_dir or new_scratch_path(dialogues.sparkSession, "genres")
    )
    return scored


def _is_fit_row() -> Column:
    return F.col("role") == "fit"


def _with_accuracy(predictions: DataFrame, is_saved: bool = False) -> DataFrame:
    return with_group_aggregates(
        predictions,
        ["role"],
        is_saved=is_saved,
        role_accuracy=accuracy("label", "predicted"),
    )
