from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fitloom.operators.ordering import (
    Ordered,
    is_in_leading_fraction,
    trim_ends,
    with_row_index,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows where about half have a null group key and ``v`` is sparse enough to be all null in some partitions."""
    rng = np.random.default_rng(0)
    groups = rng.choice([None] * 10 + list("abcdefghij"), 2000)
    values = [
        int(value) if value < 3 or i % 400 == 0 else None
        for i, value in enumerate(rng.integers(0, 999, 2000))
    ]
    return spark.createDataFrame(
        zip(groups, rng.permutation(2000).tolist(), values), "g string, at int, v int"
    )


@pytest.mark.parametrize("mode", ["many_tasks", "nothing_is_small"])
@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_aggregates_match_window_functions(request, rows, mode, by):
    request.getfixturevalue(mode)
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(F.desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = {
        "row_index": F.count("*").over(preceding_window),
        "n": F.count("*").over(group_window),
        "v_before": F.zeroifnull(F.sum("v").over(preceding_window)),
        "v_total": F.zeroifnull(F.sum("v").over(group_window)),
        "last": F.last("v", True).over(preceding_window),
    }
    ordered = (
        Ordered.of(rows, [F.desc("at")], by)
        .row_index(size="n")
        .prefix_sums("v")
        .previous(last=F.col("v"))
    )
    assert_rows(
        ordered.rows().select("g", "at", "v", *expected),
        rows.withColumns(expected).collect(),
    )


def test_row_index_distributes_large_group_across_partitions(rows, many_tasks):
    partition_counts = defaultdict(int)
    for row in (
        with_row_index(rows, ["at"], ["g"])
        .select("g", F.spark_partition_id().alias("task"))
        .collect()
    ):
        partition_counts[row.task] += row.g is None
    assert max(partition_counts.values()) < sum(partition_counts.values()) / 3


@pytest.mark.parametrize(
    ("n", "fraction", "leading"),
    [(100, 0.29, 29), (4, 0.8, 3), (1, 0.8, 0), (3, 1.0, 3), (0, 0.5, 0)],
)
def test_leading_fraction_is_exact(spark, n, fraction, leading):
    ids = spark.range(n)
    assert_rows(
        ids.filter(is_in_leading_fraction(ids, "id", fraction)),
        [(i,) for i in range(leading)],
    )


def test_trim_ends_preserves_original_index(spark, many_tasks):
    assert_rows(
        trim_ends(spark.range(29), [F.desc("id")], 0.1),
        [(i, 28 - i) for i in range(2, 27)],
    )
