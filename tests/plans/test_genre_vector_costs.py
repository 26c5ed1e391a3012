from types import SimpleNamespace

from pyspark.sql import functions as F

from fitloom.plans.dialogues import genres


def test_dialogue_vectors_are_checkpointed_only_once(spark, monkeypatch):
    columns = (
        "id AS dialogue_id",
        "'train' AS data_split",
        "'a b' AS clean_text",
        "array('drama') AS genre_list",
    )
    cleaned = spark.range(0, 20, 1, 1).selectExpr(*columns)
    checkpointed_cols = []
    stub = SimpleNamespace(
        transform=lambda docs: docs.withColumn(
            "doc_vector", F.lit([1.0] * genres.VECTOR_SIZE)
        )
    )
    checkpoint = type(cleaned).checkpoint
    monkeypatch.setattr(
        type(cleaned),
        "checkpoint",
        lambda df: checkpointed_cols.extend(df.columns) or checkpoint(df),
    )
    monkeypatch.setattr(genres, "cleaned_dialogues", lambda *_: cleaned)
    monkeypatch.setattr(genres.DocumentVectors, "fit", lambda *_, **__: stub)
    rows = genres.genre_vector_classifier(spark, "").collect()
    assert [(row.predicted, row.role_accuracy) for row in rows] == [("drama", 1.0)] * 20
    assert checkpointed_cols.count("doc_vector") == 1
