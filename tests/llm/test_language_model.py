import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import log_bilinear
from fitloom.llm.language_model import LanguageModel, TrainingConfig
from fitloom.llm.log_bilinear import LogBilinear
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows

TRAINING_CONFIG = TrainingConfig(
    word_classes=12, ending_classes=3, width=8, rate=0.1, epochs=40, shard_tokens=4000
)
PARAMETERS = np.random.default_rng(0).normal(
    size=len(log_bilinear.initial_parameters(5, 3, 0))
)
NOISE_DISTRIBUTION = np.array([0.1, 0.2, 0.3, 0.25, 0.15])


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def expected_base_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        freqs = [counts[token] for token in reference_tokenize(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), counts.total(), sum(
            math.log10((n + 0.1) / total) for n in freqs
        )


def reference_logits(model, first, second):
    return (
        np.append(model.contexts[first], model.contexts[second])
        @ model.positions
        @ model.outputs.T
        + model.biases
    )


def generate_sentences(rng, n):
    choices = (
        ["The", "a"],
        ["cat", "dog", "fox"],
        ["is", "was"],
        [f"{stem}ing" for stem in range(60)],
        ["today."],
    )
    return " ".join(rng.choice(options) for _ in range(n) for options in choices)


@pytest.fixture(scope="module")
def train_rows():
    rng = random.Random(0)
    return [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_sentences(rng, 10) for _ in range(200))]
        ),
        (3, "one"),
        (None, "one"),
    ]


@pytest.fixture(scope="module")
def model(spark, train_rows):
    return LanguageModel.fit(documents(spark, train_rows), TRAINING_CONFIG)


def test_probability_tables_match_softmax_for_each_context():
    network = LogBilinear.of(PARAMETERS, 5, 3)
    symbols = [3, 1, 4, 0, 0, 2, 0]
    contexts = [(0, 0), (0, 3), (3, 1), (1, 4), (0, 0), (0, 0), (0, 2)]
    weights = np.array(
        [
            np.exp(reference_logits(network, *context)) * NOISE_DISTRIBUTION
            for context in contexts
        ]
    )
    log_probs = log_bilinear.log_probabilities(
        network.log_probability_tables(NOISE_DISTRIBUTION), np.array(symbols)
    )
    assert np.exp(log_probs) == pytest.approx(
        weights[range(7), symbols] / weights.sum(axis=1)
    )


def test_contrastive_gradient_matches_finite_differences():
    examples = np.random.default_rng(1).integers(0, 5, (3, 2, 4))
    noise_samples = np.array([[0, 2, 2], [1, 3, 4]])

    def compute_loss(parameters):
        total = 0
        for group, (first, second, target) in (
            (g, examples[:, g, e]) for g in range(2) for e in range(4)
        ):
            log_odds = reference_logits(
                LogBilinear.of(parameters, 5, 3), first, second
            ) - math.log(3)
            total += (
                np.logaddexp(0, -log_odds[target])
                + np.logaddexp(0, log_odds[noise_samples[group]]).sum()
            )
        return total

    expected = [
        (compute_loss(PARAMETERS + step) - compute_loss(PARAMETERS - step)) / 2e-6
        for step in 1e-6 * np.eye(len(PARAMETERS))
    ]
    gradient = log_bilinear.contrastive_gradient(
        LogBilinear.of(PARAMETERS, 5, 3), examples, noise_samples
    )
    assert gradient == pytest.approx(expected, abs=1e-5)


def test_counts_are_exact_with_in_memory_lookup_or_join(
    spark, model, train_rows, nothing_is_small
):
    rows = [*train_rows, (-1, "the UNSEEN cat " * 100_000), (-2, "É" * 99)]
    lookup_rows, join_rows = (
        model.score(documents(spark, rows), lookup_size).collect()
        for lookup_size in (1000, 2)
    )
    assert_rows(
        [row[:5] for row in lookup_rows],
        expected_base_scores([text for _, text in train_rows], rows),
    )
    assert_rows(join_rows, lookup_rows)


def test_model_learns_word_order(spark, model):
    text = generate_sentences(random.Random(1), 40)
    rows = [(0, text), (1, " ".join(reversed(text.split())))]
    original_row, reversed_row = sorted(model.score(documents(spark, rows)).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        original_row.score > 0.6 * original_row.base_score
        and reversed_row.score < reversed_row.base_score
    )


def test_smoothed_word_counts_sum_to_class_mass(model):
    counts = model.counts.table.toArrow()
    class_ids = model.classes.numbers(counts["token"].combine_chunks())
    unseen_mass = 0.1 * (
        np.arange(len(model.classes.masses)) >= len(model.classes.words)
    )
    assert np.bincount(
        class_ids, counts["n"].to_numpy() + 0.1
    ) + unseen_mass == pytest.approx(model.classes.masses)


def test_training_is_independent_of_partitioning(spark, model, train_rows):
    retrained = LanguageModel.fit(
        documents(spark, train_rows[::-1]).repartition(7), TRAINING_CONFIG
    )
    assert retrained.network.outputs == pytest.approx(model.network.outputs, abs=1e-6)


def test_score_matches_reference_softmax_over_classes_and_slots(
    spark, model, train_rows
):
    text = "the 7ing Fox 31ing unseen today."
    classes = model.classes
    network = model.network
    counts = Counter(
        token
        for _, train_text in train_rows
        for token in reference_tokenize(train_text)
    )
    symbols = classes.symbols(
        pa.array(token.decode() for token in reference_tokenize(text))
    )
    history, expected = [0, 0], 0
    for token, symbol, class_id in zip(
        reference_tokenize(text), symbols.tolist(), classes.of_symbols(symbols)
    ):
        weights = np.exp(reference_logits(network, *history[-2:])) * classes.masses
        prob = weights[class_id] / weights.sum()
        if symbol >= len(classes.words):
            shared_class, slot = divmod(
                symbol - len(classes.words), TRAINING_CONFIG.slots_per_class
            )
            context_vector = np.append(
                network.contexts[history[-2:]].ravel() @ network.positions, 1
            )
            slot_weights = np.exp(model.slot_outputs[shared_class] @ context_vector)
            prob *= (
                (counts[token] + 0.1)
                * slot_weights[slot]
                / (slot_weights @ classes.slot_masses[shared_class])
            )
        history = [*history, class_id]
        expected = expected + math.log10(prob)
    assert model.score(documents(spark, [(0, text)])).first().score == pytest.approx(
        expected, rel=1e-5
    )


def test_context_distinguishes_rare_words_with_same_suffix_and_count(spark):
    texts = ["cat purring", "dog barking", "cat dog"] * 100
    model = LanguageModel.fit(
        documents(spark, enumerate(texts)), replace(TRAINING_CONFIG, word_classes=3)
    )
    assert sorted(model.classes.words) == ["", "cat", "dog"]
    pairs = [
        f"{animal} {sound}"
        for animal in ("cat", "dog")
        for sound in ("purring", "barking")
    ]
    scores = [
        row.score
        for row in sorted(model.score(documents(spark, enumerate(pairs))).collect())
    ]
    assert scores[0] > scores[1] + 0.3 and scores[3] > scores[2] + 0.3
