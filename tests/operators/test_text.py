import math

import pytest
from pyspark.sql import functions as F

from fitloom.functions.draws import Draws
from fitloom.functions.text import substitute_chars, tokenize
from fitloom.operators.text import vocabulary
from fitloom.operators.text.bleu import corpus_bleu
from fitloom.operators.text.characters import char_ngram_counts, ngram_score
from fitloom.operators.text.ciphers import (
    GramModel,
    char_accuracy,
    random_key,
    refine_key,
)
from fitloom.operators.text.sequences import (
    TermRules,
    decode_sequences,
    encode_sequences,
    normalize_terms,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(1, "b a b"), (2, "c b"), (3, ""), (4, None)], "id int, text string"
    )


@pytest.fixture(scope="module")
def counts(docs):
    return vocabulary.term_counts(docs, ["id"], tokenize("text"))


def test_vocabulary_ordering_and_limits(counts, monkeypatch):
    assert_rows(
        vocabulary.build_vocabulary(counts, order="alphabet", first_id=1),
        [(1, "a", 1), (2, "b", 3), (3, "c", 1)],
    )
    assert_rows(vocabulary.build_vocabulary(counts, min_df=2), [(0, "b", 3)])
    for limit in (10, 0):
        monkeypatch.setattr(vocabulary, "TOP_K_LIMIT", limit)
        assert_rows(
            vocabulary.build_vocabulary(counts, size=2), [(0, "b", 3), (1, "a", 1)]
        )


def test_next_word_table_without_wrapping(spark):
    result = vocabulary.next_word_table(
        spark.createDataFrame([("a b a c",)], "text string"),
        tokenize("text"),
        wrap=False,
    )
    assert_rows(result, [("a", "b", 1, 2), ("b", "a", 1, 1), ("c", None, None, 1)])


def test_encode_decode_round_trip(docs, counts, nothing_is_small):
    vocab = vocabulary.build_vocabulary(counts, size=2, first_id=4)
    encoded = encode_sequences(docs, ["id"], tokenize("text"), vocab, length=5)
    assert_rows(
        encoded,
        [
            (1, [2, 4, 5, 4, 3]),
            (2, [2, 0, 4, 3, 1]),
            (3, [2, 3, 1, 1, 1]),
            (4, [2, 3, 1, 1, 1]),
        ],
    )
    assert_rows(
        decode_sequences(encoded, ["id"], "ids", vocab),
        [(1, "b a b"), (2, "b"), (3, ""), (4, "")],
    )


def test_stop_words_lemmas_and_suffixes_are_configurable(spark):
    entries = [("the", True, None), ("mice", False, "mouse")]
    lexicon = spark.createDataFrame(
        entries, "word string, is_stop boolean, lemma string"
    )
    df = spark.createDataFrame(
        [(1, "The mice hid boxes uh axes")], "id int, text string"
    )
    rules = TermRules(endings=["s", "es"], stop_words=["uh"], lemmas={"hid": "hide"})
    assert_rows(
        normalize_terms(df, ["id"], tokenize("text"), lexicon, rules),
        [(1, ["mouse", "hide", "box", "axe"])],
    )


def test_bleu_clips_ngram_counts_and_applies_brevity_penalty(spark):
    rows = [
        ("same", "a b c d", "a b c d"),
        ("short", "a b c d", "a b c d e"),
        ("repeats", "a a a a", "a b a c"),
    ]
    df = spark.createDataFrame(rows, "g string, given string, truth string")
    scores = corpus_bleu(df, tokenize("given"), tokenize("truth"), ["g"]).select(
        "g", "matches", "bleu"
    )
    assert_rows(
        scores,
        [
            ("same", [4, 3, 2, 1], 100.0),
            ("short", [4, 3, 2, 1], 100 * math.exp(-0.25)),
            ("repeats", [2, 0, 0, 0], 0.0),
        ],
    )


def test_ngrams_are_counted_per_group_and_do_not_span_rows(spark):
    texts = spark.createDataFrame(
        [(None, "a😀a😀"), (None, "a"), ("x", "😀a"), ("y", None)],
        "g string, text string",
    ).coalesce(1)
    assert_rows(
        char_ngram_counts(texts, "text", [2], ["g"]),
        [(None, 2, "a😀", 2), (None, 2, "😀a", 1), ("x", 2, "😀a", 1)],
    )


@pytest.mark.parametrize("mode", ["many_tasks", "nothing_is_small"])
def test_unseen_ngrams_default_to_count_of_two(spark, request, docs, mode):
    request.getfixturevalue(mode)
    model = spark.createDataFrame(
        [(2, " b", 5), (2, "b ", 1), (1, "b", 9)],
        "n int, gram string, occurrences bigint",
    )
    expected = [
        (1, 4, 2, math.log(20)),
        (2, 2, 1, math.log(10)),
        (3, 0, 0, 0.0),
        (4, 0, 0, 0.0),
    ]
    assert_rows(ngram_score(docs, "id", "text", model), expected)


def test_key_search_recovers_random_keys(spark):
    alphabet = "aehnst "
    plaintext = (
        "she sent the ten hens that ate the nests at the east sea then he sat " * 20
    )
    texts = spark.range(5).withColumn("plain", F.lit(plaintext))
    encrypted = texts.withColumn(
        "coded",
        substitute_chars("plain", alphabet, random_key(alphabet, Draws(0, "id"))),
    )
    rows = (
        refine_key(encrypted, "coded", GramModel.fit(texts, "plain", alphabet))
        .select("coded", char_accuracy("plain", "decoded"))
        .collect()
    )
    assert len({row[0] for row in rows}) == 5 and {row[1] for row in rows} == {1.0}
