import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fitloom.llm.decision_list import Condition, DecisionList, Rule
from fitloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_graded_corpus,
    get_executed_plan,
    words,
)
from tests.support import assert_rows

COUNTS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_quality_stats(doc_id, text):
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    unique = words(rng, 300_000)
    noise = (
        "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r", "é"], k=200))
        for _ in range(100)
    )
    boundary_cases = (
        unique[:49],
        unique[:50],
        unique[:15] + unique[:45],
        unique[:16] + unique[:45],
        unique + unique[:5],
    )
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a a a",
                "a a a a",
                *noise,
                *map(" ".join, boundary_cases),
            ]
        ),
        (3, "one"),
        (None, "x"),
    ]
    result_df = apply_quality_rules(documents(spark, rows), DecisionList((), True))
    assert_rows(
        result_df.select(*COUNTS, "kept"),
        [(*(stats := expected_quality_stats(*row)), not stats[-1]) for row in rows],
    )
    assert not re.search("Python|Arrow|hashpartitioning", get_executed_plan(result_df))


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))

    def true_labels(features):
        return ~(
            ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (features["c"] > 0.9)
        )

    model = DecisionList.learn(train, true_labels(train) ^ (rng.random(3000) < 0.03))
    predictions = np.select(
        [rule.covers(test) for rule in model.rules],
        [rule.keep for rule in model.rules],
        True,
    )
    assert np.mean(predictions == true_labels(test)) > 0.98 and model.keep_otherwise
    top_rule_features = {
        frozenset(condition.feature for condition in rule.conditions)
        for rule in model.rules[:2]
    }
    assert (
        top_rule_features == {frozenset("ab"), frozenset("c")} and len(model.rules) <= 4
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Condition("x", True, 1.5),), True),
            Rule((Condition("x", True, 0.5),), False),
        ),
        True,
    )
    features = {"x": F.col("id")}
    expected = [
        (0, True, None),
        (1, False, "reject if x > 0.5"),
        (2, True, "keep if x > 1.5"),
    ]
    assert_rows(
        spark.range(3).select("id", rules.verdict(features), rules.reason(features)),
        expected,
    )


def test_learned_rules_classify_unlabelled_documents(spark):
    corpus = make_graded_corpus(400)
    docs = documents(spark, [row[:2] for row in corpus])
    train_labels = [(doc_id, quality) for doc_id, _, quality in corpus[:250]]
    dirty_labels = [*train_labels[:5], (5, 0), (300, None), (None, 1), (999, 0)]
    labels = documents(spark, train_labels + dirty_labels, "doc_id bigint, quality int")
    results = sorted(
        apply_quality_rules(
            docs, learn_quality_rules(docs, labels, max_documents=200)
        ).collect()
    )
    assert (
        np.mean(
            [
                row.kept == quality
                for row, (*_, quality) in zip(results[250:], corpus[250:])
            ]
        )
        > 0.98
    )
    assert any(row.rule for row in results)
