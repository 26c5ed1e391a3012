import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from fitloom.plans import tournaments
from tests.support import assert_rows, read_csv, read_table, run_sql, runs_job


def sigmoid(logit):
    return 1 / (1 + np.exp(-logit))


@pytest.fixture(scope="module")
def answers(tables):
    columns, rows = run_sql(tournaments.tournament_answer_table, tables)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def train(answers):
    return answers[answers.season == "train"].assign(intercept_id=0)


@pytest.fixture(scope="module")
def ratings(spark, tables):
    return {
        (row.kind, row.entity_id): row
        for row in tournaments.player_skill_ratings(spark, tables).collect()
    }


def index_entities(train):
    """Map each entity kind to its unique IDs and each row's index into those IDs."""
    return {
        kind: np.unique(train[f"{kind}_id"], return_inverse=True)
        for kind in ("player", "question", "intercept")
    }


def test_ratings_approximately_minimise_regularised_loss(train, ratings):
    entities = index_entities(train)
    labels = train.answer.to_numpy()
    counts = [
        (kind, int(i), int(n))
        for kind, (ids, idx) in entities.items()
        for i, n in zip(ids, np.bincount(idx))
    ]
    assert_rows([row[:3] for row in ratings.values()], counts)
    weights = {
        kind: np.array([ratings[kind, entity].weight for entity in ids])
        for kind, (ids, _) in entities.items()
    }

    def logits():
        return sum(weights[kind][idx] for kind, (_, idx) in entities.items())

    def objective():
        penalty = (weights["player"] ** 2).sum() + (weights["question"] ** 2).sum()
        return (np.logaddexp(0, logits()) - labels * logits()).sum() + penalty / 2

    fitted_loss = objective()
    for _ in range(150):
        for kind, (_, idx) in entities.items():
            p, ridge = sigmoid(logits()), kind != "intercept"
            weights[kind] -= (np.bincount(idx, p - labels) + ridge * weights[kind]) / (
                np.bincount(idx, p * (1 - p)) + ridge
            )
    assert fitted_loss < 1.001 * objective()


@pytest.fixture(scope="module")
def em_weights(train):
    """Compute reference weights with a NumPy implementation of expectation-maximisation (EM)."""
    entities = index_entities(train)
    team = train.groupby(["tourn_id", "entry_no", "question_id"]).ngroup().to_numpy()
    weights = {kind: np.zeros(len(ids)) for kind, (ids, _) in entities.items()}
    for _ in range(10):
        p = sigmoid(sum(weights[kind][idx] for kind, (_, idx) in entities.items()))
        posterior = (
            train.answer.to_numpy()
            * p
            / (1 - np.exp(np.bincount(team, np.log(1 - p)))[team])
        )
        weights = {
            kind: weights[kind] - 10 * np.bincount(idx, p - posterior) / len(p)
            for kind, (_, idx) in entities.items()
        }
    return {
        (kind, int(i)): weight
        for kind, (ids, _) in entities.items()
        for i, weight in zip(ids, weights[kind])
    }


def test_em_matches_reference_implementation(spark, tables, em_weights, out):
    expected = [(*key, weight) for key, weight in em_weights.items()]
    tournaments.tournament_answer_table(spark, tables, out)
    assert_rows(tournaments.player_skill_em(spark, tables, seasons_dir=out), expected)


@runs_job(tournaments.team_rank_forecast)
def test_forecast_ranks_teams_by_player_ratings(ran, answers, ratings):
    assert_forecast_matches_weights(
        ran, answers, {key: row.weight for key, row in ratings.items()}
    )


@runs_job(tournaments.team_rank_forecast_em)
def test_em_forecast_matches_reference_weights(ran, answers, em_weights):
    assert_forecast_matches_weights(ran, answers, em_weights)


def assert_forecast_matches_weights(job_result, answers, weights):
    entries = defaultdict(list)
    for (tourn_id, entry_no, total), rows in answers[answers.season == "test"].groupby(
        ["tourn_id", "entry_no", "total_answers"]
    ):
        skills = sorted(
            weights["player", player]
            for player in set(rows.player_id)
            if ("player", player) in weights
        )
        if skills:
            strength = 1 - math.prod(
                1 - sigmoid(weights["intercept", 0] + skill) for skill in skills
            )
            entries[int(tourn_id)].append(
                (int(entry_no), len(skills), int(total), strength)
            )
    expected, kendall_taus = [], []
    for tourn_id, teams in entries.items():
        actual, predicted = (
            np.argsort(np.argsort([-team[idx] for team in teams], kind="stable")) + 1
            for idx in (2, 3)
        )
        signs = [
            np.sign((actual[i] - actual[j]) * (predicted[i] - predicted[j]))
            for i, j in combinations(range(len(teams)), 2)
        ]
        correlations = (
            (np.corrcoef(actual, predicted)[0, 1], np.mean(signs))
            if signs
            else (None, None)
        )
        expected += [
            (tourn_id, *team[:3], int(a), team[3], int(p), *correlations)
            for team, a, p in zip(teams, actual, predicted)
        ]
        kendall_taus += [correlations[1]] if signs else []
    assert_rows(job_result.rows, expected)
    assert float(read_csv(job_result.out)[0]["mean_kendall"]) == pytest.approx(
        np.mean(kendall_taus)
    )


@runs_job(tournaments.tournament_difficulty, n=4)
def test_difficulty_lists_hardest_and_easiest_tournaments(ran, tables, train, ratings):
    names = {row.tourn_id: row.tourn_name for row in read_table(tables, "tournaments")}
    rows = [
        (
            tourn_id,
            names[tourn_id],
            len(ids),
            np.mean([ratings["question", question].weight for question in ids]),
        )
        for tourn_id, ids in train.groupby("tourn_id").question_id.unique().items()
    ]
    expected = [
        (category, rank, *row)
        for category, sign in (("hardest", 1), ("easiest", -1))
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (sign * row[3], row[0]))[:4], 1
        )
    ]
    assert_rows(ran.rows, expected)
