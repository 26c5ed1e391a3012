import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from fitloom.functions import arrays, numbers, text
from fitloom.functions.geometry import haversine_km
from tests.support import same


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(column_fn, data_type, *values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return run


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("single_space", ["", "it's", "", "é_1\xa0a?!", ":-)"]),
        ("whitespace", ["it's", "é_1", "a?!", ":-)"]),
        ("words", ["it", "s", "é_1", "a"]),
        ("long_words", ["it", "é_1"]),
        ("words_and_punctuation", ["it", "'", "s", "é_1", "a", "?!", ":-)"]),
        ("social", ["it's", "é_1", "a", "?", "!", ":-)"]),
        ("characters", list(" it's  é_1\xa0a?! :-)")),
    ],
)
def test_tokenize(evaluate, mode, expected):
    assert evaluate(
        lambda value: text.tokenize(value, mode),
        "string",
        " It's  É_1\xa0a?! :-)",
        None,
    ) == [expected, []]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("letters", "ab c_dt "),
        ("drop_punctuation", "ab cd\nété да"),
        ("space_punctuation", "a b  c d\nété да"),
        ("alphabet_words", "ab cd"),
    ],
)
def test_clean_text(evaluate, mode, expected):
    assert evaluate(
        lambda value: text.clean_text(value, mode), "string", "A-b, c_d\nÉté Да"
    ) == [expected]


def test_clean_text_supports_custom_alphabet(evaluate):
    assert evaluate(
        lambda value: text.clean_text(value, "alphabet_words", "ад"),
        "string",
        "Да, da ад",
    ) == ["да ад"]


def test_remove_stop_words_preserves_order_and_duplicates(evaluate):
    words = ["cat", "the", "uh", "bat", "cat"]
    assert evaluate(
        lambda value: text.remove_stop_words(value, ["uh"]), "array<string>", words
    ) == [["cat", "bat", "cat"]]


def test_text_helpers(evaluate):
    assert evaluate(text.fold_accents, "string", "ﬁancé ß", None) == ["fiance ß", None]
    assert evaluate(text.first_number, "string", "case010_2", "none", "9" * 20) == [
        10,
        None,
        None,
    ]
    assert evaluate(
        lambda value: text.char_ngrams(value, 2), "string", "a😀\n", "a", None
    ) == [["a😀", "😀\n"], [], []]


@pytest.mark.parametrize("kind", ["array<float>", "array<double>"])
def test_is_finite_vector(evaluate, kind):
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([1.0, value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    assert evaluate(
        lambda value: arrays.is_finite_vector(value, 2),
        kind,
        [0.0, -1.0],
        *invalid_vectors,
    ) == [True] + [False] * len(invalid_vectors)


def test_numeric_helpers(evaluate):
    assert evaluate(lambda value: numbers.clip(value, 0, 5), "int", -1, 3, 9, None) == [
        0,
        3,
        5,
        None,
    ]
    assert evaluate(
        lambda value: numbers.floor_div(value, 2), "bigint", -3, 2**62 + 3
    ) == [-2, 2**61 + 1]
    assert same(
        evaluate(numbers.softplus, "double", -1e4, 0.0, 1e4), [0.0, math.log(2), 1e4]
    )
    assert same(
        evaluate(
            lambda value: haversine_km(value, F.lit(0.0), (0, 0)),
            "double",
            90.0,
            math.nan,
        ),
        [6373 * math.pi / 2, None],
    )
