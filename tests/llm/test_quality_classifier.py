import random
import re
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.draws import Draws
from fitloom.llm.line_crf import LineCrf
from fitloom.llm.line_features import CHARACTER_CLASSES, extract_line_features
from fitloom.llm.quality_classifier import QualityClassifier
from fitloom.llm.stop_words import STOP_WORDS
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_graded_corpus, prose

RNG = np.random.default_rng(0)
FEATURES = RNG.normal(size=(7, 2))
BOUNDS = np.array([0, 4, 4, 5, 7])
POINT = RNG.normal(size=7)
GOOD_LABELS = np.array([1, 0, 0, 1, 1, 0, 1], bool)


def model(params):
    return LineCrf(params[:-1].reshape(2, 3), params[-1])


@pytest.fixture(scope="module")
def corpus():
    return make_graded_corpus(400)


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    train_labels = [(doc_id, quality) for doc_id, _, quality in corpus[:250]]
    labels = documents(
        spark,
        [*train_labels, (5, 0), (300, None), (None, 1), (-1, 1)],
        "doc_id bigint, quality int",
    )
    return QualityClassifier.fit(
        documents(spark, [*(row[:2] for row in corpus), corpus[0][:2], (-1, None)]),
        labels,
    )


def test_marginals_and_likelihood_match_brute_force_enumeration():
    crf = model(POINT)
    edges = [(0, 1), (1, 2), (2, 3), (5, 6)]
    as_current, as_previous, as_next = (FEATURES @ crf.weights).T

    def potential(labels):
        emission = as_current @ labels + sum(
            labels[b] * as_previous[a] + labels[a] * as_next[b] for a, b in edges
        )
        return np.exp(
            emission + crf.coupling * sum(labels[a] == labels[b] for a, b in edges)
        )

    labellings = np.array(list(product((0, 1), repeat=7)))
    potentials = np.array(list(map(potential, labellings)))
    assert crf.marginals(FEATURES, BOUNDS) == pytest.approx(
        potentials @ labellings / potentials.sum()
    )
    assert crf.loss(FEATURES, GOOD_LABELS, BOUNDS)[0] == pytest.approx(
        -np.log(potential(GOOD_LABELS) / potentials.sum())
    )


def test_million_line_chain_is_fast_and_numerically_stable():
    crf = model(POINT)
    features = np.random.default_rng(1).normal(size=(10**6, 2))
    start_time = time.process_time()
    marginals = crf.marginals(features, np.array([0, len(features)]))
    assert time.process_time() - start_time < 10
    # Lines hundreds of positions earlier have a negligible effect on the marginals.
    assert marginals[-500:] == pytest.approx(
        crf.marginals(features[-1000:], np.array([0, 1000]))[-500:], abs=1e-12
    )


def test_gradient_matches_finite_differences():
    def loss(params):
        return model(params).loss(FEATURES, GOOD_LABELS, BOUNDS)

    numerical_gradient = [
        (loss(POINT + step)[0] - loss(POINT - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(POINT))
    ]
    assert loss(POINT)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_features_are_independent_of_batching():
    texts = pa.array([*EDGE_CASE_TEXTS, "a b c\na b c", "c a b c"])
    unbatched = np.vstack(
        [extract_line_features(texts[i : i + 1]).features for i in range(len(texts))]
    )
    assert np.array_equal(extract_line_features(texts).features, unbatched)


def test_drops_held_out_junk_and_preserves_prose_rows(spark, corpus, classifier):
    docs = documents(spark, [row[:2] for row in corpus[250:]])
    assert sorted(classifier.keep_good(docs).collect()) == sorted(
        docs.filter("doc_id % 4 > 0").collect()
    )


def reference_line_features(text):
    """Yield the length and features of each non-blank line, computed by looping over its words."""
    stop_words = {*STOP_WORDS, *map(str.capitalize, STOP_WORDS)}
    history = [None, None]
    seen = set()
    for line in filter(
        None, (line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n"))
    ):
        words, flags = re.findall(r"[^ \t-\r]+", line), []
        for i, word in enumerate(words):
            flags.append(
                [
                    word in stop_words,
                    word == history[-1],
                    word in words[:i],
                    (*history[-2:], word) in seen,
                ]
            )
            seen.add((*history[-2:], word))
            history.append(word)
        n_bytes = len("".join(words).encode())
        ratios = [
            sum(map(line.count, characters)) / n_bytes
            for characters in CHARACTER_CLASSES
        ]
        sizes = np.log1p(len(line.encode())) / np.log1p(1000), min(
            n_bytes / len(words) / 12, 1.5
        )
        yield len(line), [
            1,
            *sizes,
            line[-1] in '.!?"',
            line in seen,
            *np.sqrt([*ratios, *np.mean(flags, axis=0)]),
        ]
        seen.add(line)


def test_scores_match_brute_force_reference(spark, corpus, classifier):
    def reference_score(text):
        if not (lines := list(reference_line_features(text))):
            return 0.0
        lengths, features = map(np.array, zip(*lines))
        as_current, as_previous, as_next = (features @ classifier.crf.weights).T
        labels = np.array(list(product((0, 1), repeat=len(lines))))
        emissions = (
            labels @ as_current
            + labels[:, 1:] @ as_previous[:-1]
            + labels[:, :-1] @ as_next[1:]
        )
        potentials = np.exp(
            emissions
            + classifier.crf.coupling * (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
        )
        return potentials @ labels @ lengths / potentials.sum() / lengths.sum()

    rng = random.Random(0)
    pool = [
        line[: rng.randrange(5, 120)]
        for _, text, _ in corpus[:40]
        for line in text.split("\n")[:1]
    ]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices([*pool, "", "No, no no! 42"], k=rng.randint(1, 8)))
        for _ in range(60)
    ]
    scores = [
        row.score
        for row in classifier.score(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        list(map(reference_score, texts)), rel=1e-7, abs=1e-12
    )
    assert sum(0.01 < score < 0.99 for score in scores) > 10


def test_classifier_save_and_load_preserves_scores(spark, corpus, classifier, out):
    docs = documents(spark, [row[:2] for row in corpus[:20]])
    classifier.save(spark, out)
    assert sorted(QualityClassifier.load(spark, out).score(docs).collect()) == sorted(
        classifier.score(docs).collect()
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, classifier):
    rng = random.Random(1)
    good_lines = [prose(rng, 40).replace("\n", " ") for _ in range(6)]
    lines = good_lines + [line.replace(" ", "### ") for line in good_lines]
    rows = [
        (1, "\n\n".join(lines)),
        (2, prose(rng, 100_000)),
        (None, good_lines[0]),
        (None, good_lines[0]),
    ]
    scored = classifier.score(
        documents(spark, rows + [(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS)])
    ).collect()
    by_id = {row.doc_id: row for row in scored}
    assert [
        prob > 0.5 for prob in by_id[1].line_scores[:5] + by_id[1].line_scores[7:]
    ] == [True] * 5 + [False] * 5
    assert by_id[1].score == pytest.approx(
        np.average(by_id[1].line_scores, weights=list(map(len, lines)))
    )
    assert by_id[2].score > 0.9 and [by_id[-i][1:] for i in range(3)] == [(0.0, [])] * 3
    assert len(scored) == 10 and all(0 <= row.score <= 1 for row in scored)


@pytest.mark.parametrize(
    "piece, times",
    [("\n", 500_001), ("word ", 31 * 2**20 // 5)],
    ids=["lines", "bytes"],
)
def test_oversized_text_sampled_first_does_not_consume_sample_budget(
    spark, corpus, piece, times
):
    labels = create_local_df(
        spark, [row[::2] for row in corpus[:250]], "doc_id bigint, quality int"
    )
    first_id = labels.orderBy(Draws(0, "doc_id").uniform("sample")).first().doc_id
    docs = documents(spark, [row[:2] for row in corpus])
    padded = F.concat(
        "text",
        F.repeat(F.lit(piece), F.when(F.col("doc_id") == first_id, times).otherwise(0)),
    )
    filtered_df = QualityClassifier.fit(
        docs.withColumn("text", padded), labels
    ).keep_good(docs.filter("doc_id >= 250"))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id, _, is_good in corpus[250:] if is_good
    ]


def test_fit_raises_when_no_labelled_text_fits_max_bytes(spark, corpus):
    labels = create_local_df(
        spark, [row[::2] for row in corpus], "doc_id bigint, quality int"
    )
    with pytest.raises(ValueError, match="fits into 9 bytes"):
        QualityClassifier.fit(
            documents(spark, [row[:2] for row in corpus]), labels, max_bytes=9
        )
