import pytest
from pyspark.sql import functions as F

from fitloom.operators.joins import BROADCAST_LIMIT_CONF_KEY, long_tail_join
from tests.support import assert_rows, settings


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcasts_only_most_frequent_keys_and_matches_plain_join(
    spark, monkeypatch, how
):
    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    words = spark.range(300).selectExpr("concat('w', id) AS word", "id AS place")
    facts = spark.range(1000).selectExpr(
        "id", "if(id > 0, concat('w', id % 320), NULL) AS word"
    )
    with settings(spark, {BROADCAST_LIMIT_CONF_KEY: "10000"}):
        joined = long_tail_join(facts, words, "word", "place", how)
    assert_rows(
        joined, facts.join(words, "word", how).select("id", "word", "place").collect()
    )
    assert [0 < df.count() < 50 for df in broadcast_dfs] == [True]
