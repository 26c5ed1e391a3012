import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import IntegerType

from fitloom.models.logistic import Classes, LogisticModel


@pytest.mark.parametrize("kind", [np.float64, np.bool_])
def test_large_array_is_not_materialized_as_a_table_on_the_driver(
    spark, monkeypatch, out, kind
):
    row_counts, create_df = [0], spark.createDataFrame

    def spy_create_df(data, *args):
        row_counts.append(len(data) if isinstance(data, pa.Table) else 0)
        return create_df(data, *args)

    monkeypatch.setattr(spark, "createDataFrame", spy_create_df)
    monkeypatch.setattr(type(spark.range(0)), "toArrow", None)
    weights = (
        np.maximum(np.random.default_rng(0).normal(size=(70_001, 2)), 0).astype(kind).T
    )
    LogisticModel(Classes([0, 1], IntegerType()), weights).save(out)
    assert max(row_counts) < 10
    np.testing.assert_array_equal(LogisticModel.load(out).weights, weights, strict=True)
