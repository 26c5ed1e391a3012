import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fitloom.functions.draws import Draws
from fitloom.models import descent
from fitloom.models.blocks import sum_batches
from fitloom.models.gradient_regression import GradientRegression
from fitloom.models.least_squares import fit_ols
from fitloom.models.objectives import LogisticLoss, SquaredLoss, training_rows
from fitloom.operators.sampling import make_regression

WEIGHTS = [1.5, 0.3, -0.7]
FEATURES = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def table(spark):
    return make_regression(spark.range(1000), "id", WEIGHTS, noise=1e-3)


def test_sum_batches_tree_aggregates_many_partitions(spark):
    assert sum_batches(
        spark.range(0, 70, numPartitions=80),
        lambda batch: [batch[0].to_numpy().sum(), 1],
    ) == [2415, 70]


def test_least_squares_recovers_known_weights(table):
    weights, intercept = fit_ols(table, FEATURES, "y", intercept=True)
    assert [*weights, intercept] == pytest.approx([*WEIGHTS, 5e-4], abs=1e-4)


def test_least_squares_returns_minimum_norm_solution(spark):
    df = spark.createDataFrame(
        [(x, 2.0 * x, 0.1, 5.0 * x + 1) for x in (1.0, 2.0, 4.0)],
        "a double, b double, flat double, y double",
    )
    weights, intercept = fit_ols(df, ["a", "b", "flat"], "y", intercept=True)
    assert [*weights, intercept] == pytest.approx([1, 2, 0, 1], abs=1e-9)


@pytest.mark.parametrize("intercept", [False, True])
@pytest.mark.parametrize("case", ["scales", "outlier"])
def test_least_squares_is_stable_with_badly_scaled_features(spark, case, intercept):
    rng = np.random.default_rng(0)
    a = rng.uniform(1e6, 1e7, 200)
    b = rng.uniform(1, 5, 200)
    y = 1e-5 * a + 30 * b + rng.normal(size=200)
    if case == "outlier":
        a = np.append(99_999_999, rng.integers(1, 5, 199)).astype(float)
    df = spark.createDataFrame(
        np.column_stack([a, b, y]).tolist(), "a double, b double, y double"
    )
    weights, bias = fit_ols(df, ["a", "b"], "y", intercept)
    expected = np.linalg.lstsq(np.column_stack([a, b, np.full(200, intercept)]), y)[0]
    assert [*weights, bias] == pytest.approx(expected, rel=1e-7)


def test_estimator_pipeline_and_model_save_load_round_trip(table, tmp_path):
    estimator_path, pipeline_path, model_path = (
        str(tmp_path / name) for name in ("estimator", "pipeline", "fitted")
    )
    regression = GradientRegression(
        labelCol="y", learningRate=0.5, tol=1e-9, maxIter=5000
    )
    regression.setFeaturesCol("vector").setPredictionCol("guess").save(estimator_path)
    Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="vector"),
            GradientRegression.load(estimator_path),
        ]
    ).save(pipeline_path)
    model = Pipeline.load(pipeline_path).fit(table)
    assert model.stages[-1].getWeights() == pytest.approx(WEIGHTS, abs=1e-4)
    assert 10 < model.stages[-1].getStepsTaken() < 5000
    model.save(model_path)
    before, after = (
        fitted.transform(table).select("y", "guess").collect()
        for fitted in (model, PipelineModel.load(model_path))
    )
    assert (
        before == after and max(abs(y - prediction) for y, prediction in after) < 1e-3
    )


@pytest.mark.parametrize(
    "columns",
    [("'x' AS features", "1.0 AS label"), ("array(1.0) AS features", "'x' AS label")],
)
def test_invalid_column_types_are_rejected(spark, columns):
    with pytest.raises(TypeError, match="string"):
        GradientRegression().fit(spark.range(1).selectExpr(*columns))


def test_fit_takes_no_steps_without_training_rows(spark):
    df = spark.range(1).selectExpr(
        "array(1.0, 2.0) AS features", "double(NULL) AS label"
    )
    model = GradientRegression().fit(df)
    assert (model.getStepsTaken(), model.transform(df).first().prediction) == (0, 0.0)


def test_logistic_loss_is_exact_and_stays_finite(spark):
    df = spark.createDataFrame(
        [(1, [2.0, 0.0], 1.0), (2, [0.0, 1.0], -1.0)],
        "id int, x array<double>, y double",
    )
    with training_rows(df, "x", "y", 2, Draws(0, "id")) as cached:
        values, gradients = LogisticLoss(cached).smooth(
            np.array([[0.0, 0.0], [1e6, 1e6]])
        )
    assert values == pytest.approx([math.log(2), 5e5])
    assert gradients == pytest.approx(np.array([[-0.5, 0.25], [0.0, 0.5]]))


def test_minibatches_are_resampled_each_step_and_independent_of_partitioning(table):
    def get_batch_sizes(n_partitions):
        with training_rows(
            table.repartition(n_partitions), F.array(*FEATURES), "y", 3, Draws(0, "id")
        ) as rows:
            objective = SquaredLoss(rows)
            return [
                objective.batch_gradients(np.zeros((1, 3)), step, 0.1)[1]
                for step in range(200)
            ]

    batch_sizes = get_batch_sizes(1)
    assert batch_sizes == get_batch_sizes(5)
    assert [np.mean(batch_sizes), np.std(batch_sizes)] == pytest.approx(
        [100, math.sqrt(90)], abs=2.5
    )


def test_variance_reduction_with_snapshot_at_optimum_needs_one_full_pass(table):
    with training_rows(table, F.array(*FEATURES), "y", 3, Draws(0, "id")) as rows:
        objective = SquaredLoss(rows)
        trace = descent.run_descent(
            objective,
            descent.variance_reduced(objective, 1.0, 0.1, objective.optimum()),
            250,
            every=100,
        )
    assert trace.iterations == [0, 100, 200, 250]
    assert trace.weights == pytest.approx(objective.optimum(), abs=1e-6)
    assert trace.data_passes[-1] == pytest.approx(1 + 250 * 2 * 0.1, rel=0.03)


@pytest.mark.parametrize("loss", [LogisticLoss, SquaredLoss])
def test_sparse_and_dense_features_give_the_same_fit(spark, loss):
    rng = np.random.default_rng(0)
    x = (rng.normal(size=(60, 5)) * (rng.random((60, 5)) < 0.4)).tolist()
    records = [
        (i, row, [entry for entry in enumerate(row) if entry[1]], row[0] - row[1])
        for i, row in enumerate(x)
    ]
    schema = "id int, dense array<double>, sparse array<struct<index int, value double>>, y double"
    df = spark.createDataFrame(records, schema).coalesce(2)

    def run_optimizers(features_col):
        with training_rows(df, features_col, "y", 5, Draws(0, "id")) as rows:
            objective = loss(rows, 0.01, 0.01)
            start = np.arange(5) / 10
            optimizers = (
                descent.subgradient(objective, 0.5, start),
                descent.fista(objective, 2.0, start),
                descent.minibatch(objective, 0.5, 0.3, start=start),
                descent.variance_reduced(objective, 0.5, 0.3, start=start),
                descent.coupled(objective, 2.0, 2.0, 0.3, start),
            )
            return np.array(
                [
                    descent.run_descent(objective, optimizer, 2).points
                    for optimizer in optimizers
                ]
            )

    assert (dense := run_optimizers("dense")) == pytest.approx(
        run_optimizers("sparse")
    ) and (dense[:, 0] == np.arange(5) / 10).all()
