"""Quality filtering by rules that a person can read: two fixed ones, then a decision list learned from labels.

Statistics and rules are built-in expressions, so judging a corpus is one scan without a shuffle or a Python worker.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import safe_divide
from fitloom.llm.corpus import binary_labels, sample_documents, text_or_empty
from fitloom.llm.decision_list import DecisionList
from fitloom.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# What the rules may test: each feature's numerator and denominator.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "ended_line_share": ("n_ended_lines", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 10_000,
    seed: int = 0,
) -> DecisionList:
    """Learn rules from a sample of at most ``max_documents`` labelled documents; a label of 1 means keep.

    Only their statistics are collected. Documents that fail the fixed rules teach nothing, nor do null or
    contradictory labels. Without usable labels the list is empty and keeps everything.
    """
    sample = sample_documents(docs, binary_labels(labels, label), max_documents, seed)
    described = _with_statistics(sample, "draw", "label").filter(~_fails_base_rules())
    rows = described.select("draw", "label", *_features().values()).collect()
    _, truth, *columns = (
        np.array(sorted(rows), float).reshape(-1, 2 + len(RATIO_FEATURES)).T
    )
    return DecisionList.learn(dict(zip(RATIO_FEATURES, columns)), truth == 1)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """For each row: ``doc_id``, the counts of :func:`text_statistics`, ``base_failed``, ``kept`` and ``rule``.

    ``base_failed`` marks texts of under 50 words, null and empty ones included, and those of which more than half
    repeats. They are never kept. For the others, ``rule`` names the learned rule that decided, if any did. Rows
    that repeat or lack an id are judged like any other, and further columns are ignored. Texts are measured whole,
    however long, and no rows give none.
    """
    failed = _fails_base_rules()
    features = _features()
    return _with_statistics(docs, "doc_id").withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & rules.verdict(features),
            "rule": F.when(~failed, rules.reason(features)),
        }
    )


def _with_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    # Coming out of a generator, the counts cannot be inlined, and computed again, in each condition that uses one.
    return docs.select(*kept, F.inline(F.array(text_statistics(text_or_empty()))))


def _features() -> dict[str, Column]:
    return {
        name: safe_divide(F.col(part), F.col(whole), 0.0)
        for name, (part, whole) in RATIO_FEATURES.items()
    }


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
