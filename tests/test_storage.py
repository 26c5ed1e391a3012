from fitloom.storage import store


def test_store_preserves_column_order_with_special_characters_in_names(spark):
    df = spark.range(3).select("id", "id", "id").toDF("part", "a.b", "c`d")
    stored_df = store(df, partition_by=["part"])
    assert (
        stored_df.columns == df.columns and sorted(stored_df.collect()) == df.collect()
    )
