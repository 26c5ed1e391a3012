from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fitloom.operators.joins import (
    BROADCAST_LIMIT_CONF_KEY,
    HotKeys,
    enrich,
    semi_join,
    lookup_join,
    checkpoint_and_check_size,
    with_group_aggregates,
)
from tests.support import assert_rows, settings


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 100)
    return spark.range(0, 4000, numPartitions=8).withColumn("key", key)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        [(key, f"name {key}") for key in [None, *range(50)]], "key bigint, name string"
    )


@pytest.mark.parametrize("mode", ["many_tasks", "nothing_is_small"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(request, facts, lookup, mode, how):
    request.getfixturevalue(mode)
    joined = lookup_join(facts, lookup, "key", how)
    assert_rows(joined, facts.join(lookup, "key", how).select(joined.columns).collect())


def test_hot_key_is_salted_when_broadcast_is_disabled(facts, lookup, nothing_is_small):
    joined = lookup_join(facts, lookup, "key").select(
        "key", F.spark_partition_id().alias("task")
    )
    assert (
        max(Counter(row.task for row in joined.collect() if row.key == 0).values())
        <= 2000 / 2
    )


def test_only_hot_keys_are_salted(facts):
    salt_buckets = dict(
        facts.select("key", HotKeys.of(facts, ["key"]).lanes()).distinct().collect()
    )
    assert salt_buckets.pop(0) == 16 and set(salt_buckets.values()) == {1}


def test_hot_key_in_single_partition_is_salted_by_column(
    facts, lookup, nothing_is_small
):
    joined = lookup_join(facts.coalesce(1), lookup, "key", spread_by="id").select(
        "key", F.spark_partition_id()
    )
    assert (
        max(
            Counter(
                partition_id for key, partition_id in joined.collect() if key == 0
            ).values()
        )
        <= 2000 / 2
    )


def test_group_aggregates_include_null_keys(facts, nothing_is_small):
    sizes = Counter(row.key for row in facts.collect())
    assert_rows(
        with_group_aggregates(facts, ["key"], n=F.count("*")),
        [(*row, sizes[row.key]) for row in facts.collect()],
    )


def test_size_estimate_includes_nested_values(spark):
    def is_broadcastable(length):
        return checkpoint_and_check_size(
            spark.createDataFrame(
                [({"k": [("x" * length, [1.0])]}, Vectors.dense(1, 2))]
            )
        )[1]

    with settings(spark, {BROADCAST_LIMIT_CONF_KEY: "1000"}):
        assert is_broadcastable(10) and not is_broadcastable(1000)


def test_enrich_fills_defaults_and_semi_join_keeps_matches(spark, lookup):
    keys = spark.createDataFrame([(1,), (1,), (99,), (None,)], "key bigint")
    assert_rows(
        enrich(keys, lookup, "key", {"name": "?"}),
        [(1, "name 1"), (1, "name 1"), (99, "?"), (None, "?")],
    )
    assert_rows(semi_join(keys, lookup.union(lookup), "key"), [(1,), (1,)])
