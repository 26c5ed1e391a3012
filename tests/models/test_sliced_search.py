import numpy as np
import pytest

from fitloom.arrow import create_local_df
from fitloom.models import blocks, logistic
from fitloom.models.logistic import fit_nested_logistic
from fitloom.models.quasi_newton import ConvergenceWarning
from tests.models.test_classifiers import make_sparse_df
from tests.support import spark_jobs


@pytest.mark.parametrize(("multinomial", "dense"), [(True, False), (False, True)])
def test_distributed_optimizer_for_large_models_matches_driver_optimizer(
    spark, monkeypatch, multinomial, dense
):
    rng = np.random.default_rng(0)
    x = rng.random((60, 14)) * (rng.random((60, 14)) < 0.2)
    labels = [
        "abc"[class_idx]
        for class_idx in (x[:, :3] + rng.random((60, 3)))[:, : 2 + multinomial].argmax(
            axis=1
        )
    ]
    df = make_sparse_df(spark, x, labels)
    if dense:
        df = create_local_df(
            spark, zip(x.tolist(), labels), "terms array<double>, label string"
        )

    def fit_model():
        with pytest.warns(ConvergenceWarning):
            return fit_nested_logistic(
                df, "terms", "label", [11], multinomial=multinomial, max_steps=3
            )[0]

    expected = fit_model()
    monkeypatch.setattr(logistic, "MAX_DRIVER_WEIGHTS", 10)
    monkeypatch.delattr(logistic, "minimize_together")
    actual = fit_model()
    assert actual.weights == pytest.approx(expected.weights, abs=1e-9)
    assert actual.objective == pytest.approx(expected.objective)


def test_long_history_dot_products_are_aggregated_before_collect(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    monkeypatch.setattr(logistic, "MAX_DRIVER_WEIGHTS", 1)
    monkeypatch.setattr(blocks, "MAX_VALUES_TO_DRIVER", 10)
    df = make_sparse_df(spark, np.eye(4), list("abab")).repartition(2).localCheckpoint()
    with spark_jobs(spark) as jobs, pytest.warns(ConvergenceWarning):
        fit_nested_logistic(df, "terms", "label", [4], max_steps=1)
    assert any(job.count(3) > 1 and 1 in job for job in jobs)
