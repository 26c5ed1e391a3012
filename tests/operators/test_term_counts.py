from collections import Counter

from fitloom.arrow import create_local_df
from fitloom.operators.text.vocabulary import term_counts
from fitloom.plans.documents import toxicity
from fitloom.sources import tables as table_sources
from tests.support import assert_rows


def shuffles_by_doc_id(spark, monkeypatch, job, input_dir):
    monkeypatch.setattr(table_sources, "MAX_SPLITS_TO_SPREAD", -1)
    texts = create_local_df(
        spark, [(1, "a b a"), (2, "b c")], "doc_id bigint, text string"
    )
    texts.write.parquet(f"{input_dir}/documents.parquet")
    texts.select("doc_id").write.parquet(f"{input_dir}/labels.parquet")
    result = job(spark, input_dir)
    assert result.count() == 4
    return (
        "hashpartitioning(doc_id"
        in result._jdf.queryExecution().executedPlan().toString()
    )


def test_term_counts_aggregate_duplicate_and_null_keys(spark):
    rows = [
        (1, ["a", "b", "a", None]),
        (2, ["a"]),
        (2, ["a", "c"]),
        (None, ["b"]),
        (None, ["b"]),
        (3, []),
        (4, None),
    ]
    counts = Counter((key, token) for key, tokens in rows for token in tokens or [])
    lengths = Counter(key for key, _ in counts.elements())
    result = term_counts(
        create_local_df(spark, rows, "id int, tokens array<string>"),
        ["id"],
        "tokens",
        "length",
    )
    assert_rows(
        result, [(key, token, n, lengths[key]) for (key, token), n in counts.items()]
    )


def test_labelled_term_count_plan_has_no_aggregation(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        toxicity,
        "store",
        lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()),
    )
    toxicity._build_term_count_tables(
        create_local_df(spark, [(1, 0, "a b a"), (2, 1, "b")], toxicity.LABELLED_SCHEMA)
    )
    assert ["Aggregate" in plan for plan in plans] == [False]
