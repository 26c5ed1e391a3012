"""Toxicity classifier tests. All abusive texts and words are synthetic test data."""

import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm.abuse_lists import PATTERNS
from fitloom.llm.label_model import LabelModel
from fitloom.llm.text_arrays import Texts
from fitloom.llm.toxicity import N_HASH_FEATURES, ToxicityClassifier
from fitloom.llm.voters import PUNCTUATION, Voters, Words
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
LISTED_INSULTS = "idiot moron loser scum trash worthless pathetic disgusting".split()
UNLISTED_INSULTS = [f"zhurg{suffix}" for suffix in "a et ik on ul ash imp or".split()]


def generate_corpus(insults):
    rng = random.Random(0)
    for doc_id in range(500):
        tokens = prose(rng, 150).split(" ")
        for _ in range(4 * (doc_id % 7 == 0)):
            tokens.insert(
                rng.randrange(len(tokens)),
                rng.choice(insults) + rng.choice(["", ",", "!"]),
            )
        yield doc_id, " ".join(tokens)


def test_label_model_recovers_accuracies_and_voter_dependency_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.01, 0.02, 0.05, 0.01, 0.08]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(y_true)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.accuracies(patterns, counts) == pytest.approx(
        [y_true[flagged].mean() for flagged in votes.T], abs=0.02
    )
    single_prob, correlated_prob = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 1, 1]], bool)
    )
    assert correlated_prob == pytest.approx(single_prob, abs=0.02)


@pytest.mark.parametrize(("n_refuted", "is_trusted"), [(0, True), (10, False)])
def test_voters_outside_correlated_group_are_trusted_unless_labels_disagree(
    n_refuted, is_trusted
):
    rng = np.random.default_rng(0)
    votes = np.zeros((1000, 8), bool)
    labels = np.full(1000, np.nan)
    votes[:15, :2] = True
    votes[15:100, 3:] = rng.random((85, 5)) < 0.85
    votes[:, 2] = votes[:, 3:].any(axis=1)
    labels[:n_refuted] = 0
    assert (
        LabelModel.fit(votes, np.ones(1000), labels).posterior(votes[:1]) > 0.5
    ) == is_trusted


def test_label_model_recovers_true_posterior_for_every_vote_pattern():
    def joint_probability(label, votes):
        """Return P(label, votes) for four conditionally independent voters and a fifth that mostly copies the fourth."""
        independent_rates = [0.8, 0.7, 0.6, 0.5] if label else [0.01, 0.02, 0.05, 0.08]
        rates = [*independent_rates, 0.9 if votes[3] else 0.2 if label else 0.01]
        return math.prod(
            rate if flag else 1 - rate
            for rate, flag in zip([0.2, *rates], [label, *votes])
        )

    patterns = np.array(list(product((False, True), repeat=5)))
    negative, positive = (
        np.array([joint_probability(label, votes) for votes in patterns])
        for label in (0, 1)
    )
    model = LabelModel.fit(
        patterns, 1e8 * (negative + positive), np.full(len(patterns), np.nan)
    )
    # Fitting stops once the likelihood plateaus, slightly before it reaches the true rates.
    assert model.posterior(patterns) == pytest.approx(
        positive / (negative + positive), abs=0.01
    )


def test_scores_match_reference_logistic_model(spark):
    lexicons = {"words": ["oaf", "lout"], "stems": ["dolt*", "oaf"]}
    pattern = "go away"
    weights = np.random.default_rng(0).normal(scale=0.5, size=10 + N_HASH_FEATURES)

    def lexicon_features(words, terms):
        hits = [
            any(
                word == term or term[-1] == "*" and word.startswith(term[:-1])
                for term in terms
            )
            for word in words
        ]
        density = max(sum(hits[i : i + 1000]) for i in range(len(hits) + 1)) / min(
            len(words) or 1, 1000
        )
        n_distinct = len({word for word, hit in zip(words, hits) if hit})
        return (
            density >= (0.003 if n_distinct > 1 else 0.015),
            100 * min(density, 0.02),
            math.log1p(n_distinct),
        )

    def reference_score(text):
        lowered = (text or "").lower()
        words = [word.strip(PUNCTUATION) for word in re.findall(r"[^ \t-\r]+", lowered)]
        n = lowered.count(pattern)
        pattern_features = (
            n > 0,
            100 * min(n / min(len(words) or 1, 1000), 0.02),
            math.log1p(n),
        )
        features = np.array(
            [
                *(lexicon_features(words, terms) for terms in lexicons.values()),
                pattern_features,
            ]
        )
        distinct = Texts.of(pa.array([" ".join(set(words))]))
        word_logit = (
            weights[10:][distinct.hashes(distinct.words()) % N_HASH_FEATURES].sum()
            / (len(set(words)) or 1) ** 0.5
        )
        return 1 / (
            1 + math.exp(-weights[0] - weights[1:10] @ features.T.ravel() - word_logit)
        )

    rng = random.Random(0)
    insults = ["Oaf!", "lout", "“doltish”", "dolts,", "Go away", "loaf"]
    texts = list(EDGE_CASE_TEXTS)
    for n_words, n_insults in product((10, 200, 2500), (0, 1, 4, 30)):
        tokens = prose(rng, n_words).split(" ") + rng.choices(insults, k=n_insults)
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    classifier = ToxicityClassifier(
        Voters.of(lexicons, {"dismissals": pattern}), None, {}, weights
    )
    assert_rows(
        classifier.score(documents(spark, enumerate(texts))),
        enumerate(map(reference_score, texts)),
    )


def test_voters_match_words_stems_and_patterns():
    voters = Voters.of(
        {"words": ["oaf"], "stems": ["dolt*"]}, {"threats": PATTERNS["threats"]}
    )
    texts = [
        "An OAF!",
        "a loaf",
        "“Doltish,” I said",
        "I'll hurt you",
        "oaf " + "calm " * 300,
        None,
    ]
    expected = [[1, 0, 0], [0, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]
    assert voters.poll(Words.of(pa.array(texts))).votes.tolist() == expected


@pytest.mark.parametrize(
    ("insults", "n_labels"), [(LISTED_INSULTS, 0), (UNLISTED_INSULTS, 300)]
)
def test_fitted_and_reloaded_models_classify_unlabelled_documents(
    spark, out, insults, n_labels
):
    benign_text = prose(random.Random(1), 100_000)
    edge_cases = [
        (-1 - i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, benign_text])
    ]
    toxic_suffix_row = (504, " ".join([benign_text, *insults]))
    docs = documents(
        spark,
        [
            *generate_corpus(insults),
            toxic_suffix_row,
            *edge_cases,
            edge_cases[0],
            (None, "calm"),
        ],
    )
    train_labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(n_labels)]
    labels = documents(
        spark, [*train_labels, (1, 1), (1, 0), (400, None), (None, 1)], LABEL_SCHEMA
    )
    classifier = ToxicityClassifier.fit(docs, labels)
    scored = classifier.score(docs).collect()
    assert len(scored) == 510 and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.3} == set(range(0, 505, 7))
    classifier.save(spark, out)
    assert_rows(ToxicityClassifier.load(spark, out).score(docs), scored)
