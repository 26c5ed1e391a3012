import math
from pathlib import Path

import numpy as np
import pytest

from fitloom.plans import embeddings, translation
from tests.support import (
    assert_rows,
    fit_reference_logistic,
    finite_vector,
    read_csv,
    read_table,
    run_sql,
    runs_job,
    reference_tokenize,
)


class BruteForceIndex:
    """Brute-force cosine similarity index over the finite, non-zero vectors of the given width."""

    def __init__(self, pairs, width):
        self.vectors = {
            key: np.array(vector)
            for key, vector in pairs
            if finite_vector(vector, width) and any(vector)
        }
        self.ids = sorted(self.vectors)
        self.units = np.array(
            [self.vectors[key] / np.linalg.norm(self.vectors[key]) for key in self.ids]
        )

    def nearest(self, vector, k):
        cosines = self.units @ (vector / np.linalg.norm(vector))
        top_idx = np.flatnonzero(cosines >= np.partition(cosines, -k)[-k] - 1e-8)
        return [
            (self.ids[i], cosines[i])
            for i in top_idx[np.argsort(-cosines[top_idx].round(9), kind="stable")][:k]
        ]


class BilingualLexicon:
    def __init__(self, folder):
        words = read_table(folder, "lexicon")
        self.src, self.trg = (
            BruteForceIndex(
                [(w.word, w.word_vector) for w in words if w.lang == lang], 25
            )
            for lang in ("src", "trg")
        )
        entries = [
            (w.word, target, w.dict_split)
            for w in words
            if w.lang == "src"
            for target in w.translations or []
        ]
        self.pairs = [
            entry
            for entry in entries
            if entry[0] in self.src.vectors and entry[1] in self.trg.vectors
        ]
        x = np.array(
            [
                self.src.vectors[source]
                for source, _, split in self.pairs
                if split == "train"
            ]
        )
        y = np.array(
            [
                self.trg.vectors[target]
                for _, target, split in self.pairs
                if split == "train"
            ]
        )
        self.linear = np.linalg.lstsq(np.column_stack([x, np.ones(len(x))]), y)[0]
        u, _, vt = np.linalg.svd(x.T @ y)
        self.orthogonal = u @ vt


@pytest.fixture(scope="module")
def languages(tables):
    return BilingualLexicon(tables)


def test_linear_and_orthogonal_maps_match_numpy(spark, tables, languages):
    for job, matrix in (
        (translation.embedding_linear_map, languages.linear),
        (translation.embedding_orthogonal_map, languages.orthogonal),
    ):
        assert_rows(
            job(spark, tables),
            [(*position, weight) for position, weight in np.ndenumerate(matrix)],
        )


@runs_job(translation.translation_precision_at_k)
def test_precision_at_k_matches_brute_force(ran, languages):
    held_out = [
        (languages.src.vectors[source], target)
        for source, target, split in languages.pairs
        if split == "test"
    ]
    expected = []
    for name, matrix in (
        ("linear", languages.linear),
        ("orthogonal", languages.orthogonal),
    ):
        for k in (1, 5, 10):
            hits = sum(
                target
                in dict(languages.trg.nearest([*x, 1][: len(matrix)] @ matrix, k))
                for x, target in held_out
            )
            expected.append((name, k, len(held_out), hits, hits / len(held_out)))
    assert_rows(ran.rows, expected)


@runs_job(translation.word_by_word_translation)
def test_word_by_word_translation_matches_brute_force(ran, tables, languages):
    next_words = {
        row[0]: row[1] for row in run_sql(translation.next_word_table, tables)[1]
    }
    expected = []
    for pair in read_table(tables, "sentence_pairs"):
        words, last_match, oov_count = [], None, 0
        for token in reference_tokenize(pair.src):
            if token in languages.src.vectors:
                words.append(
                    last_match := languages.trg.nearest(
                        languages.src.vectors[token] @ languages.orthogonal, 1
                    )[0][0]
                )
            else:
                words.append(next_words.get(last_match, token))
                oov_count += 1
        expected.append((pair.pair_id, " ".join(words), oov_count))
    assert_rows(ran.rows, expected)


@runs_job(translation.word_neighbours)
def test_word_neighbours_match_brute_force(ran, tables, languages):
    expected = []
    for lang, index in (("src", languages.src), ("trg", languages.trg)):
        for word, vector in index.vectors.items():
            neighbours = [
                neighbour
                for neighbour in index.nearest(vector, 11)
                if neighbour[0] != word
            ][:10]
            expected += [
                (lang, word, rank, *neighbour)
                for rank, neighbour in enumerate(neighbours, 1)
            ]
    assert_rows(ran.rows, expected)
    rejected_count = sum(
        file.read_text().count("\n") for file in Path(ran.out).glob("*-rejected/*.txt")
    )
    assert rejected_count == sum(
        len(word.word_vector or []) != 25 for word in read_table(tables, "lexicon")
    )


@runs_job(embeddings.embedding_neighbours)
def test_embedding_neighbours_match_brute_force(ran, tables):
    index = BruteForceIndex(
        [(row.vec_id, row.embedding) for row in read_table(tables, "embeddings")], 64
    )
    expected = [
        (key, rank, *match)
        for key, v in index.vectors.items()
        for rank, match in enumerate(index.nearest(v, 10), 1)
    ]
    assert_rows(ran.rows, expected)


@runs_job(embeddings.embedding_linear_head)
def test_linear_head_is_close_to_the_exact_optimum(ran, tables):
    rows = {
        row.vec_id: row
        for row in read_table(tables, "embeddings")
        if finite_vector(row.embedding, 64)
    }
    train = [row for row in rows.values() if row.label is not None and row.vec_id % 5]
    classes, predict_proba = fit_reference_logistic(
        np.array([row.embedding for row in train]), [row.label for row in train]
    )
    result = ran.rows
    assert {row.vec_id for row in result} == rows.keys()
    assert {row.vec_id for row in result if row.is_train} == {
        row.vec_id for row in train
    }
    for row in result:
        (probs,) = predict_proba([rows[row.vec_id].embedding])
        assert [row.probability, probs.max()] == pytest.approx(
            [probs[classes.index(row.predicted)]] * 2, abs=0.002
        )
    accuracy_by_split = {
        record["is_train"]: float(record["accuracy"]) for record in read_csv(ran.out)
    }
    assert accuracy_by_split["true"] == pytest.approx(
        np.mean(
            [row.predicted == rows[row.vec_id].label for row in result if row.is_train]
        )
    )


@runs_job(embeddings.temperature_sampling)
def test_sampled_classes_follow_softmax_distribution(ran, tables):
    logits_by_id = {
        row.vec_id: np.array(row.embedding)
        for row in read_table(tables, "embeddings")
        if finite_vector(row.embedding)
    }
    rows = ran.rows
    expected = [
        (
            key,
            setting,
            temperature,
            int(logits.argmax()),
            1 / np.exp((logits - logits.max()) / temperature).sum(),
        )
        for key, logits in logits_by_id.items()
        for setting, temperature in enumerate((0.1, 0.2, 0.5, 1.0, 2.0), 1)
    ]
    assert_rows([row[:5] for row in rows], expected)
    assert all(0 <= row.drawn < len(logits_by_id[row.vec_id]) for row in rows)
    for setting in range(1, 6):
        expected_hits, hits = np.sum(
            [
                (row.best_chance, row.drawn == row.best)
                for row in rows
                if row.setting_no == setting
            ],
            axis=0,
        )
        assert abs(hits - expected_hits) < 4 * math.sqrt(expected_hits)
