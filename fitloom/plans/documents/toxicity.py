"""Toxic text classification. Even document IDs form the training set and odd IDs form the test set."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.text import tokenize
from fitloom.models.descent import PROGRESS_SCHEMA, concat_progress
from fitloom.models.naive_bayes import GaussianNaiveBayes
from fitloom.models.sparse_logistic import SparseFit, fit_sparse_logistic
from fitloom.models.text_classifier import (
    TextClassifier,
    sweep_vocabulary_sizes,
    with_term_vectors,
)
from fitloom.operators.joins import lookup_join, with_group_aggregates
from fitloom.operators.metrics import roc_auc
from fitloom.operators.relational import union_tagged
from fitloom.operators.text.vocabulary import (
    build_vocabulary,
    term_counts,
    with_token_ids,
)
from fitloom.operators.text.weights import TfIdf
from fitloom.plans.documents.terms import VOCABULARY_SIZE, load_documents
from fitloom.session import run_concurrently, map_concurrently
from fitloom.sources.delimited import read_delimited, write_delimited
from fitloom.sources.tables import load_table
from fitloom.storage import materialize, new_scratch_path, store

LABELLED_SCHEMA = "doc_id bigint, toxic int, text string"
SELECTION_SCHEMA = "token string, saved_weight double, weight double, objective double, test_loss double"
SWEEP_SIZES = (20, 50, 100, 250, 500, 1000, 1500, 2000, 3000, 4000, 5000)
_DOCUMENT_COLUMNS = ["doc_id", "is_train", "toxic"]


def classify_toxic_files(
    spark: SparkSession, input_path: str, multiline: bool = True
) -> DataFrame:
    """Classify texts from TSV files using term counts and using TF-IDF, and report the ROC AUC of each."""
    docs, counts = _build_term_count_tables(
        read_delimited(
            spark, input_path, LABELLED_SCHEMA, sep="\t", multiline=multiline
        )
    )
    train_counts = counts.filter("is_train")

    def fit_and_score(feature_type: str) -> DataFrame:
        if feature_type == "counts":
            terms = counts
            value_col = "term_count"
            vocabulary_size = VOCABULARY_SIZE
        else:
            tfidf = TfIdf.fit(train_counts, docs.filter("is_train").count())
            terms = tfidf.transform(counts, "doc_id")
            value_col = "weight"
            vocabulary_size = None
        vocabulary = materialize(build_vocabulary(train_counts, size=vocabulary_size))
        vectors = materialize(
            with_term_vectors(
                docs, "doc_id", terms, value_col, vocabulary, counts.count()
            )
        )
        model = TextClassifier.fit(
            vectors.filter("is_train"),
            "doc_id",
            "toxic",
            vocabulary.count(),
            multinomial=False,
        )
        probability = model.classes.probability_of(1, "probabilities").alias(
            "probability"
        )
        return materialize(
            model.transform(vectors).select(*_DOCUMENT_COLUMNS, probability)
        )

    scored = union_tagged(
        map_concurrently(spark, fit_and_score, ("counts", "tfidf")), "features"
    )
    auc_scores = roc_auc(
        scored, F.col("toxic") == 1, "probability", ["features", "is_train"]
    )
    return lookup_join(
        scored,
        auc_scores.withColumnRenamed("auc", "split_auc"),
        ["features", "is_train"],
        small=True,
    )


def toxic_text_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled texts as TSV files, and predict the probability that each text is toxic."""
    output_dir = output_dir or new_scratch_path(spark, "labelled-texts")
    write_delimited(_load_labelled_documents(spark, data_dir), output_dir, sep="\t")
    return classify_toxic_files(spark, output_dir)


def toxic_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the log odds that each labelled text is toxic, using Gaussian naive Bayes on term counts."""
    docs, counts = _build_term_count_tables(_load_labelled_documents(spark, data_dir))
    features = with_token_ids(
        counts, build_vocabulary(counts.filter("is_train"), size=VOCABULARY_SIZE)
    )
    model = GaussianNaiveBayes.fit(
        docs.filter("is_train"),
        features.filter("is_train"),
        "toxic",
        "token_id",
        "term_count",
    )
    log_odds = F.get("scores", 1) - F.get("scores", 0)
    return model.transform(docs, features, "doc_id").select(
        "doc_id",
        "is_train",
        log_odds.alias("log_odds"),
        (log_odds > 0).cast("int").alias("predicted"),
    )


def toxic_vocabulary_sweep(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = SWEEP_SIZES
) -> DataFrame:
    """Compute the train and test ROC AUC of the term-count classifier for each vocabulary size."""
    docs, counts = _build_term_count_tables(_load_labelled_documents(spark, data_dir))
    vocabulary = materialize(
        build_vocabulary(counts.filter("is_train"), size=max(sizes))
    )
    vectors = materialize(
        with_term_vectors(
            docs, "doc_id", counts, "term_count", vocabulary, counts.count()
        )
    )
    return sweep_vocabulary_sizes(
        vectors, "toxic", "is_train", sizes, vocabulary.count()
    )


def toxic_sparse_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_path: str | None = None,
    steps: int = 100,
    step_size: float = 16.0,
    l1: float = 1e-4,
    seconds: float = math.inf,
) -> DataFrame:
    """Select tokens that predict toxicity, using L1-regularized logistic regression on L2-normalized log term counts.

    Training saves a ``halfway`` checkpoint and resumes from it, with each half limited to half of ``seconds``. It then
    saves the ``final`` model, which records whether it timed out, and the ``trace``. Either model can be the ``start_path``
    of another run. Returns one row per training token with both models' weights, the objective and the test loss.
    """
    output_dir = output_dir or new_scratch_path(spark, "sparse-logistic")
    docs, counts = _build_term_count_tables(_load_labelled_documents(spark, data_dir))
    if docs.filter("is_train").isEmpty():
        return create_local_df(spark, [], SELECTION_SCHEMA)
    log_count = F.log1p("term_count")
    counts_with_norm = with_group_aggregates(
        counts, ["doc_id"], is_saved=True, norm=F.sqrt(F.sum(log_count * log_count))
    )
    features = store(
        counts_with_norm.select(
            "doc_id", "is_train", "token", (log_count / F.col("norm")).alias("value")
        )
    )
    train_args, test_args = (
        (docs.filter(predicate), features.filter(predicate), "doc_id", "toxic")
        for predicate in ("is_train", "NOT is_train")
    )

    initial_model = SparseFit.load(spark, start_path) if start_path else SparseFit({})
    halfway_model, first_progress = fit_sparse_logistic(
        *train_args, initial_model, steps // 2, step_size, l1, seconds / 2
    )
    halfway_model.save(spark, f"{output_dir}/halfway")
    checkpoint = SparseFit.load(spark, f"{output_dir}/halfway")
    final_model, second_progress = fit_sparse_logistic(
        *train_args,
        checkpoint,
        initial_model.steps + steps - checkpoint.steps,
        step_size,
        l1,
        seconds / 2,
    )
    final_model.save(spark, f"{output_dir}/final")
    create_local_df(
        spark, concat_progress(first_progress, second_progress), PROGRESS_SCHEMA
    ).coalesce(1).write.parquet(f"{output_dir}/trace")

    tokens = features.filter("is_train").select("token").distinct()
    for name, model in {"saved_weight": checkpoint, "weight": final_model}.items():
        tokens = lookup_join(
            tokens,
            model.to_frame(spark).toDF("token", name),
            "token",
            "left",
            small=True,
        )
    metrics = {
        "objective": float(second_progress.objective),
        "test_loss": final_model.mean_loss(*test_args),
    }
    return tokens.fillna(0.0).withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def _load_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = load_table(spark, data_dir, "labels").filter(F.col("toxic").isin(0, 1))
    return lookup_join(load_documents(spark, data_dir), labels, "doc_id").select(
        "doc_id", "toxic", "text"
    )


def _build_term_count_tables(labelled_docs: DataFrame) -> list[DataFrame]:
    """Materialize and return the document metadata (without text) and the per-document term counts."""
    docs = labelled_docs.withColumn("is_train", F.col("doc_id") % 2 == 0)
    counts = term_counts(docs, _DOCUMENT_COLUMNS, tokenize("text"))
    return run_concurrently(
        labelled_docs.sparkSession,
        partial(materialize, docs.select(_DOCUMENT_COLUMNS)),
        partial(store, counts),
    )
