"""Tests for aggregation, ranking, sampling, feature and metric operators on small tables."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.operators import aggregates, metrics, relational, sampling
from fitloom.operators.correlation import rank_correlations
from fitloom.operators.curves import flag_best_epochs
from fitloom.operators.features import CategoryEncoder, Imputer, MinMax, RareFlagPruner
from tests.support import assert_rows


def test_rank_correlations_match_brute_force(spark, many_tasks):
    rng = np.random.default_rng(0)
    a = rng.integers(0, 70, 300)
    groups = {
        None: (a, a // 3 + rng.integers(0, 20, 300)),
        "falling": (a[:9], -a[:9]),
        "flat": (a[:5], 0 * a[:5]),
        "lone": (a[:1], a[:1]),
    }
    rows = [
        (name, int(x), float(y))
        for name, columns in groups.items()
        for x, y in zip(*columns)
    ] + [("lone", None, 1.0)]
    expected = [("flat", 5, None, None), ("lone", 1, None, None)]
    for name in (None, "falling"):
        signs = np.sign(
            [
                np.subtract(left, right)
                for left, right in combinations(zip(*groups[name]), 2)
            ]
        )
        kendall = signs.prod(axis=1).sum() / math.sqrt(np.abs(signs).sum(axis=0).prod())
        expected.append(
            (
                name,
                len(groups[name][0]),
                pd.DataFrame(groups[name]).T.rank().corr()[0][1],
                kendall,
            )
        )
    assert_rows(
        rank_correlations(
            spark.createDataFrame(rows, "g string, a int, b double"), "a", "b", ["g"]
        ),
        expected,
    )


@pytest.mark.parametrize("fetched", [0, 100])
def test_exact_medians_interpolate(spark, many_tasks, monkeypatch, fetched):
    monkeypatch.setattr(aggregates, "MAX_FETCHED_VALUES", fetched)
    rows = [
        (1.0, 5.0, None),
        (2.0, 5.0, math.nan),
        (4.0, 9.0, None),
        (100.0, math.inf, None),
    ]
    df = spark.createDataFrame(rows, "even double, odd double, none double")
    assert aggregates.exact_medians(df, df.columns) == {
        "even": 3.0,
        "odd": 5.0,
        "none": None,
    }


def test_concat_text_preserves_order_across_partitions(spark, many_tasks):
    texts = [
        None if 100 < i < 300 else "" if i % 50 == 0 else str(i) for i in range(400)
    ]
    rows = [("long", i, text) for i, text in enumerate(texts)][::-1] + [
        ("none", 0, None)
    ]
    non_null_texts = [text for text in texts if text is not None]
    result = aggregates.concat_text(
        spark.createDataFrame(rows, "g string, at int, text string"),
        "g",
        "text",
        ["at"],
    )
    assert_rows(
        result,
        [("long", len(non_null_texts), " ".join(non_null_texts)), ("none", 0, "")],
    )


def test_pivot_leaves_missing_cells_null(spark):
    long = spark.createDataFrame(
        [(1, "a", 1.0), (1, "a", 2.0), (2, "", 5.0)],
        "row int, column string, value double",
    )
    wide = aggregates.pivot_mean(
        long, "row", "column", "value", {"a": "first", "": "second"}
    )
    assert wide.columns == ["row", "first", "second"]
    assert_rows(wide, [(1, 1.5, None), (2, None, 5.0)])


def test_ensembles_and_noisy_or(spark):
    scores = spark.createDataFrame(
        [(1, [0.5, 0.2]), (1, [0.2, 0.6]), (2, [0.1, 0.1])],
        "id int, scores array<double>",
    )
    assert_rows(
        aggregates.ensemble_scores(scores, ["id"], "scores", how="sum"),
        [(1, 2, [0.7, 0.8], 1), (2, 1, [0.1, 0.1], 0)],
    )
    assert_rows(
        scores.groupBy("id").agg(aggregates.noisy_or(F.col("scores")[0])),
        [(1, 0.6), (2, 0.1)],
    )


def test_null_and_nan_match_not_equal_but_not_greater_than(spark):
    df = spark.createDataFrame(
        enumerate([None, math.nan, 0.0, 4.0]), "id int, value double"
    )
    assert_rows(
        relational.filter_rows(df, [("value", "!=", 0)]).select("id"),
        [(0,), (1,), (3,)],
    )
    assert_rows(relational.filter_rows(df, [("value", ">", 3)]).select("id"), [(3,)])


def test_best_epoch_is_earliest_on_ties(spark):
    curve = spark.createDataFrame(
        [(1, epoch, loss) for epoch, loss in enumerate([None, 3.0, 1.0, 2.0, 1.0])],
        "run int, epoch int, loss double",
    )
    flagged = sorted(
        flag_best_epochs(curve, "run", "epoch", "loss", mode="min").collect()
    )
    assert [row.epoch for row in flagged if row.improved] == [1, 2]
    assert [row.epoch for row in flagged if row.is_best] == [2]


@pytest.mark.parametrize(
    "draw",
    [
        lambda ids, seed: sampling.random_split(ids, "id", {"a": 1, "b": 3}, seed),
        lambda ids, seed: sampling.assign_shuffled_batches(ids, "id", 7, seed),
        lambda ids, seed: sampling.undersample_majority(
            ids.withColumn("class", F.col("id") < 9), "class", "id", seed
        ),
        lambda ids, seed: sampling.sample_without_replacement(
            ids.withColumn("g", F.col("id") % 2), ["g"], ["id"], 5, seed
        ),
    ],
)
def test_sampling_depends_on_seed_but_not_partitioning_or_order(spark, draw):
    ascending_df = spark.range(0, 200, numPartitions=1)
    descending_df = spark.range(199, -1, -1, numPartitions=5)
    assert (
        sorted(draw(ascending_df, 1).collect())
        == sorted(draw(descending_df, 1).collect())
        != sorted(draw(ascending_df, 2).collect())
    )


def test_sampled_labels_follow_softmax_probabilities(spark):
    df = spark.range(20_000).withColumn(
        "scores", F.lit([1000 + 2 * math.log(prob) for prob in (0.1, 0.6, 0.3)])
    )
    counts = Counter(
        row.drawn
        for row in sampling.sample_labels(df, ["id"], "scores", F.lit(2.0)).collect()
    )
    assert [counts[label] / 20_000 for label in range(3)] == pytest.approx(
        [0.1, 0.6, 0.3], abs=0.012
    )


def test_feature_transformers_fit_on_training_data_only(spark):
    schema = "id int, x double, flat double, kind string"
    train = spark.createDataFrame(
        [(1, 2.0, 7.0, "z"), (2, 6.0, 7.0, "a"), (3, math.nan, None, None)], schema
    )
    test = spark.createDataFrame([(4, 10.0, 9.0, "a"), (5, None, None, "new")], schema)
    imputed = Imputer.fit(train, {"x": "mean", "flat": -1.0}).transform(test)
    scaled = MinMax.fit(train, ["x", "flat"]).transform(imputed)
    encoded = CategoryEncoder.fit(train, "kind", first_seen_by="id").one_hot(
        scaled, "one_hot"
    )
    assert_rows(
        encoded,
        [
            (4, 10.0, 9.0, "a", 2.0, 0.0, [0, 1]),
            (5, 4.0, -1.0, "new", 0.5, 0.0, [0, 0]),
        ],
    )
    with pytest.raises(ValueError, match="mode"):
        Imputer.fit(train, {"x": "mode"})


def test_pruner_keeps_flag_at_exact_frequency_threshold(spark):
    flags = spark.createDataFrame(
        [(["edge", "rare"],)] * 2 + [(["edge"],), (None,)] + [([],)] * 26,
        "flags array<string>",
    )
    assert RareFlagPruner.fit(flags, "flags").kept == ["edge"]


def test_error_metrics_skip_invalid_targets(spark):
    df = spark.createDataFrame(
        [(2.0, 1.0), (4.0, 5.0), (0.0, 1.0), (None, 1.0)], "truth double, guess double"
    )
    assert_rows(
        df.agg(
            metrics.rmse("truth", "guess"), metrics.mape("truth", "guess", percent=True)
        ),
        [(1.0, 37.5)],
    )


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(spark, many_tasks):
    rows = [
        ("a", True, 0.9),
        ("a", True, 0.5),
        ("a", False, 0.5),
        ("a", False, 0.1),
        ("b", True, 0.3),
    ]
    df = spark.createDataFrame(rows, "g string, positive boolean, score double")
    assert_rows(
        metrics.roc_auc(df, F.col("positive"), "score", ["g"]),
        [("a", 0.875), ("b", None)],
    )
