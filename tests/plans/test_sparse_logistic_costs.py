import math

from fitloom.arrow import create_local_df
from fitloom.plans.documents import toxicity
from tests.support import assert_rows, settings


def test_counts_are_l2_normalised_without_sort(spark, monkeypatch, out):
    docs_df = create_local_df(
        spark, [(0, 1, "a b a"), (1, 0, "b"), (2, 0, None)], toxicity.LABELLED_SCHEMA
    )
    for name in ("documents", "labels"):
        docs_df.write.parquet(f"{out}/{name}.parquet")
    stored_dfs, original_store = [], toxicity.store
    monkeypatch.setattr(
        toxicity, "store", lambda df: stored_dfs.append(df) or original_store(df)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        toxicity.toxic_sparse_logistic(spark, out, steps=2)
        assert [
            "Sort" in df._jdf.queryExecution().executedPlan().toString()
            for df in stored_dfs
        ] == [False, False]
    norm = math.hypot(math.log(3), math.log(2))
    expected = [
        (0, True, "a", math.log(3) / norm),
        (0, True, "b", math.log(2) / norm),
        (1, False, "b", 1.0),
    ]
    assert_rows(stored_dfs[-1], expected)
