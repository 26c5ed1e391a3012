from types import SimpleNamespace

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.models.trials import (
    is_in_sample,
    learning_curve,
    predict_out_of_fold,
    successive_halving,
)
from tests.support import assert_rows, plain_draw

GROUPS = [None, *range(45), *range(45)]


@pytest.fixture
def rows(spark):
    return create_local_df(spark, enumerate(GROUPS), "id int, host int")


def count_sampled(fraction):
    return sum(plain_draw(group) < fraction for group in GROUPS)


def fit_stub_model(train_df, error_floor=0.0, min_rows=1):
    """Return a stub model whose error approaches `error_floor` with more rows and is NaN below `min_rows`."""
    error = (
        error_floor + 1 / n_rows
        if (n_rows := train_df.count()) >= min_rows
        else float("nan")
    )
    return SimpleNamespace(transform=lambda df: df.withColumn("error", F.lit(error)))


def test_sampling_keeps_groups_intact(rows):
    expected = [(i, group) for i, group in enumerate(GROUPS) if plain_draw(group) < 0.3]
    assert_rows(rows.filter(is_in_sample("host", 0.3)), expected)


def test_invalid_trial_parameters_are_rejected(rows):
    pipeline, loss = Pipeline(stages=[]), F.avg("id")
    with pytest.raises(ValueError, match="factor"):
        successive_halving(pipeline, [{}], rows, rows, "host", loss, factor=1)
    with pytest.raises(ValueError, match="share"):
        learning_curve(pipeline, rows, rows, "host", loss, [0.5, 2])
    with pytest.raises(ValueError, match="two folds"):
        predict_out_of_fold(pipeline, rows, "host", 1)
