from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.operators.trajectories.replay import ReplayBuffer
from fitloom.operators.trajectories.returns import lambda_returns
from fitloom.operators.trajectories.values import fit_q_table
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("gamma", "lam", "chunk_steps"),
    [
        (0.99, 0.92, 1024),
        (0.99, 0.92, 7),
        (1.0, 1.0, 64),
        (0.1, 0.1, 1024),
        (0.9, 0.0, 1024),
    ],
)
def test_lambda_returns_match_reference_for_long_episodes_with_gaps(
    spark, many_tasks, gamma, lam, chunk_steps
):
    rng = np.random.default_rng(0)
    rows = [
        (1, step, *rng.normal(size=2).tolist())
        for step in np.cumsum(rng.integers(1, 3, 2500)).tolist()
    ]
    expected, next_value, lambda_return = [], 0.0, 0.0
    for row in reversed(rows):
        lambda_return = row[2] + gamma * ((1 - lam) * next_value + lam * lambda_return)
        next_value = row[3]
        expected.append((*row, lambda_return, lambda_return - row[3]))
    transitions = spark.createDataFrame(
        rows, "episode_id bigint, step_no int, reward double, value double"
    )
    assert_rows(lambda_returns(transitions, "value", gamma, lam, chunk_steps), expected)


def test_replay_buffer_samples_uniformly_from_most_recent_steps(spark, many_tasks):
    transitions = spark.range(100).select(
        "id",
        F.lit(1).alias("run"),
        F.expr("id div 7 AS episode_id"),
        F.expr("id % 7 AS step_no"),
    )
    buffer = ReplayBuffer(transitions, ["run"])
    assert sorted(
        row.id for row in buffer.sample(capacity=5, n=9, replace=False).collect()
    ) == [95, 96, 97, 98, 99]
    sample_counts = Counter(
        row.id for row in buffer.sample(capacity=4, n=4000, replace=True).collect()
    )
    assert sample_counts == pytest.approx(dict.fromkeys(range(96, 100), 1000), abs=110)


def test_q_values_propagate_backward_when_broadcast_is_disabled(
    spark, nothing_is_small
):
    rows = [
        ("a", 0, 0.0, "b", False),
        ("a", 1, 0.25, "a", True),
        ("b", 0, 1.0, "a", True),
    ]
    transitions = spark.createDataFrame(
        rows, "state string, action int, reward double, next_state string, done boolean"
    )
    q_table = fit_q_table(transitions, learning_rate=1.0, gamma=0.5, sweeps=2)
    assert_rows(
        q_table,
        [("a", 0, 1, 0.5, True), ("a", 1, 1, 0.25, False), ("b", 0, 1, 1.0, True)],
    )
