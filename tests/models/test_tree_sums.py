import numpy as np
import pytest

from fitloom.models import blocks
from tests.support import spark_jobs


@pytest.mark.parametrize(
    ("n_values", "per_merge", "stages"),
    [(9, 64, [6]), (20_000, 64, [6, 1]), (40_000, 3, [6, 2, 1])],
)
def test_large_partial_sums_are_aggregated_before_collect(
    spark, monkeypatch, n_values, per_merge, stages
):
    monkeypatch.setattr(blocks, "MAX_SUMS_PER_MERGE", per_merge)
    partials = spark.sparkContext.parallelize(range(5), 6).map(
        lambda i: [1, np.arange(n_values) * i]
    )
    with spark_jobs(spark) as jobs:
        count, total = blocks.tree_sum(partials, n_values)
    assert count == 5 and (total == 10 * np.arange(n_values)).all()
    assert [sorted(job, reverse=True) for job in jobs] == [stages]


def test_large_tree_sum_returns_none_for_empty_rdd(spark):
    assert blocks.tree_sum(spark.sparkContext.parallelize([], 3), 10**6) is None
    assert blocks.tree_sum(spark.sparkContext.emptyRDD(), 10**6) is None
