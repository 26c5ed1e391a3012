import numpy as np
import pytest
from pyspark.sql import functions as F
from fitloom.models.forests import fit_forest_regressor
from fitloom.models.naive_bayes import GaussianNaiveBayes
from fitloom.models.networks import DenseNetwork, Layer
from fitloom.models.quasi_newton import ConvergenceWarning
from fitloom.models.ratings import fit_skill_em, fit_skill_ratings
from tests.support import assert_rows, settings


def make_sparse_df(spark, features, labels):
    terms = (
        [(int(index), float(row[index])) for index in np.flatnonzero(row)]
        for row in features
    )
    return spark.createDataFrame(
        zip(range(len(features)), terms, labels),
        "id int, terms array<struct<index int, value double>>, label string",
    )


def test_forest_grows_deep_trees_and_is_independent_of_partition_count(spark):
    bits = F.array(*(F.getbit("id", F.lit(bit)).cast("double") for bit in range(9)))
    df = spark.range(4096).select(
        "id", bits.alias("x"), (F.col("id") % 512).cast("double").alias("y")
    )

    def fit_predict(n_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            forest = fit_forest_regressor(
                df.repartition(int(n_partitions)), "id", "x", "y", 1
            )
            return [row.prediction for row in sorted(forest.transform(df).collect())]

    assert (predictions := fit_predict("4")) == fit_predict("8") and len(
        set(predictions)
    ) > 500


def test_naive_bayes_scores_are_null_when_all_features_are_constant(spark):
    counts_df = spark.createDataFrame(
        [(1, 0, "t", 2), (2, 1, "t", 2)], "id int, label int, term string, n int"
    )
    labels_df = counts_df.select("id", "label")
    model = GaussianNaiveBayes.fit(labels_df, counts_df, "label", "term", "n")
    assert_rows(
        model.transform(labels_df, counts_df, "id"),
        [(1, 0, [None, None]), (2, 1, [None, None])],
    )


@pytest.fixture
def entries(spark):
    rows = [
        (1, 0, [1, 2], 0, [1, None, 0]),
        (1, 1, [1], 0, [0, None, 1]),
        (2, 0, [2, 3], 3, [1]),
    ]
    return spark.createDataFrame(
        rows,
        "tourn_id bigint, entry_no int, players array<bigint>, first_question bigint, answers array<int>",
    )


def test_ratings_are_the_same_without_broadcasts(entries, request):
    expected = fit_skill_em(entries, iterations=2).to_frame().collect()
    request.getfixturevalue("nothing_is_small")
    assert_rows(fit_skill_em(entries, iterations=2).to_frame(), expected)


def test_warns_when_ratings_do_not_converge(entries):
    with pytest.warns(ConvergenceWarning, match="after 1 passes"):
        fit_skill_ratings(entries, max_passes=1)


def test_rejects_mismatched_layer_shapes():
    with pytest.raises(ValueError, match="cannot feed"):
        DenseNetwork(
            [Layer(np.ones((2, 3)), np.ones(3)), Layer(np.ones((4, 1)), np.ones(1))]
        )
