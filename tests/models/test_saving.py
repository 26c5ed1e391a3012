"""Tests for saving and loading. All texts are synthetic."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, LongType

from fitloom.arrow import create_local_df
from fitloom.functions.text import tokenize
from fitloom.operators.features import MinMax
from fitloom.operators.text.vocabulary import term_counts
from fitloom.persistence import Saveable

TEXTS = [
    "<b>good</b> bed",
    "the good view",
    "bad bed",
    "a bad, bad smell",
    None,
    "view unseen",
]


@dataclass(frozen=True)
class ValueHolder(Saveable):
    held: object


@pytest.fixture
def docs(spark):
    return create_local_df(
        spark, zip(range(6), TEXTS, "ppnnnp"), "id int, text string, label string"
    )


def test_save_load_round_trip_preserves_values(spark, out):
    expected_values = [
        None,
        True,
        -(2**70),
        0.1 + 0.2,
        float("inf"),
        "é\n",
        (1, [2]),
        {None: 1, 2: {"table": 3}},
        np.int8(4),
    ]
    arrays = [np.arange(6).reshape(2, 3) / 7, np.zeros((0, 2)), np.array([True, False])]
    ValueHolder([*expected_values, ArrayType(LongType()), MinMax.fit, *arrays]).save(
        out
    )
    *values, data_type, method, float_array, empty_array, bool_array = ValueHolder.load(
        out
    ).held
    assert (values, data_type, method) == (
        expected_values,
        ArrayType(LongType()),
        MinMax.fit,
    )
    for actual, expected in zip((float_array, empty_array, bool_array), arrays):
        np.testing.assert_array_equal(actual, expected, strict=True)
