"""Player ratings from team results: P(correct) = sigmoid(intercept + player skill + question easiness).

The model has one weight per player and per question, so the weights grow with the data and are kept in DataFrames.
The input has one row per team entry in a tournament: ``tourn_id``, ``entry_no``, distinct ``players``, the id of its
``first_question`` and its ``answers`` (1, 0 or null). Spark joins the weights to these compact rows and aggregates the
results. The much larger set of per-player answers is only materialised as arrays within each task.
"""

import math
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import map_batches
from fitloom.functions.arrays import collect_in_order
from fitloom.functions.numbers import clip, sigmoid
from fitloom.models.quasi_newton import ConvergenceWarning
from fitloom.operators.aggregates import noisy_or
from fitloom.operators.joins import HotKeys, lookup_join, checkpoint_and_check_size
from fitloom.operators.relational import union_tagged
from fitloom.session import repartition_without_coalescing
from fitloom.storage import truncate_lineage, materialize

ENTRY_KEYS = ["tourn_id", "entry_no"]
# Composite key of a weight. tourn_id is set for questions and null for players.
ENTITY_KEYS = ["tourn_id", "entity_id"]
MAX_NEWTON_STEP = 2.0
# Round so that players with identical histories get identical weights, regardless of summation order.
WEIGHT_DECIMALS = 9
_WEIGHT_SCHEMA = "tourn_id bigint, entity_id bigint, weight double"


@dataclass(frozen=True)
class Ratings:
    """Fitted ratings. Both DataFrames have columns ``tourn_id``, ``entity_id``, ``n_answers`` and ``weight``."""

    players: DataFrame
    questions: DataFrame
    intercept: float

    def to_frame(self) -> DataFrame:
        """Return all weights in one DataFrame tagged by ``kind``, which is empty if there are no answers."""
        columns = ["entity_id", "n_answers", "weight"]
        intercept_df = self.players.agg(
            F.lit(0).cast("long"), F.sum("n_answers"), F.lit(self.intercept)
        ).toDF(*columns)
        dfs_by_kind = {
            "player": self.players,
            "question": self.questions,
            "intercept": intercept_df,
        }
        return union_tagged(
            {kind: df.select(columns) for kind, df in dfs_by_kind.items()}, "kind"
        ).filter("n_answers > 0")

    def team_strengths(self, entries: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each entry's number of rated players and the probability that at least one answers correctly.

        Entries with no answers or no rated players are excluded.
        """
        members_df = _filter_answered_entries(entries).select(
            *ENTRY_KEYS, *extra_cols, F.explode("players").alias("entity_id")
        )
        rated_df = lookup_join(
            members_df, self.players.select("entity_id", "weight"), "entity_id"
        )
        strength = noisy_or(sigmoid(F.col("weight") + self.intercept))
        return rated_df.groupBy(*ENTRY_KEYS, *extra_cols).agg(
            F.count("*").cast("int").alias("rated_players"), strength.alias("strength")
        )

    def tournament_easiness(self) -> DataFrame:
        """Return the count and mean weight of answered questions per tournament. Lower weights mean harder."""
        by_tournament = self.questions.filter("n_answers > 0").groupBy("tourn_id")
        return by_tournament.agg(
            F.count("*").cast("int").alias("n_questions"),
            F.avg("weight").alias("easiness"),
        )


def fit_skill_ratings(
    entries: DataFrame, tolerance: float = 2e-4, max_passes: int = 200
) -> Ratings:
    """Minimise the total log loss plus ``||w||^2 / 2``, using the team's answer as the label for every member.

    With the question weights fixed, the player weights are coupled only through the intercept, and vice versa. The
    solver therefore alternates exact Newton steps between the two sides until the relative change in the objective
    over two passes is within ``tolerance``. Emits a ``ConvergenceWarning`` if it has not converged after
    ``max_passes``.
    """
    season = _Season(entries)
    weights_by_side = dict(
        zip(("player", "question"), _split_global_and_tournament_weights(season.zeros))
    )
    intercept = 0.0
    penalties = dict.fromkeys(weights_by_side, 0.0)
    objectives = [math.inf, math.inf]
    weight, gradient, curvature = map(F.col, ("weight", "slope", "curvature"))
    for pass_index in range(max_passes):
        side = ("question", "player")[pass_index % 2]
        members_df = season.weighted(
            Ratings(*weights_by_side.values(), intercept), by_team=False
        )
        terms_df = truncate_lineage(
            _aggregate_newton_terms(members_df, side, intercept), pass_index // 2
        )
        loss, penalties[side], intercept_neg_gradient, intercept_curvature = (
            terms_df.agg(
                F.sum("loss"),
                F.sum(weight * weight) / 2,
                F.sum((curvature * weight - gradient) / (curvature + 1)),
                F.sum(curvature / (curvature + 1)),
            ).first()
        )
        if not intercept_curvature:
            break
        intercept_step = intercept_neg_gradient / intercept_curvature
        newton_step = clip(
            (intercept_step - gradient - weight) / (curvature + 1),
            -MAX_NEWTON_STEP,
            MAX_NEWTON_STEP,
        )
        new_weight = F.when(
            F.col("n_answers") > 0,
            F.round(weight + newton_step - intercept_step, WEIGHT_DECIMALS),
        ).otherwise(0.0)
        weights_by_side[side] = terms_df.select(
            *ENTITY_KEYS, "n_answers", new_weight.alias("weight")
        )
        intercept = round(intercept + intercept_step, WEIGHT_DECIMALS)
        objectives.append(loss + sum(penalties.values()))
        if abs(objectives[-3] - objectives[-1]) <= tolerance * objectives[-1]:
            break
    else:
        warnings.warn(
            f"The ratings were still improving after {max_passes} passes.",
            ConvergenceWarning,
            stacklevel=2,
        )
    return Ratings(*weights_by_side.values(), intercept)


def fit_skill_em(
    entries: DataFrame, iterations: int = 10, learning_rate: float = 10.0
) -> Ratings:
    """Fit ratings by expectation-maximisation, distributing credit for each correct answer among team members.

    A member's credit is the posterior probability that they knew the answer, given that at least one member did.
    Each iteration takes one gradient step for all weights on the mean log loss, using these credits as soft labels.
    """
    season = _Season(entries)
    weights_df, intercept = season.zeros, 0.0
    n_answers = (
        _split_global_and_tournament_weights(weights_df)[0]
        .agg(F.sum("n_answers"))
        .first()[0]
    )
    for iteration in range(iterations if n_answers else 0):
        teams_df = season.weighted(
            Ratings(*_split_global_and_tournament_weights(weights_df), intercept),
            by_team=True,
        )
        updates_df = _compute_credit_updates(
            teams_df, intercept, learning_rate / n_answers
        )
        by_entity = weights_df.unionByName(
            updates_df, allowMissingColumns=True
        ).groupBy(ENTITY_KEYS)
        weights_df = truncate_lineage(
            by_entity.agg(
                *(F.sum(name).alias(name) for name in ("n_answers", "weight"))
            ),
            iteration,
        )
        # Every answer belongs to exactly one player, so the intercept update is the sum of all player updates.
        intercept = (
            _split_global_and_tournament_weights(weights_df)[0]
            .agg(F.sum("weight"))
            .first()[0]
        )
    return Ratings(*_split_global_and_tournament_weights(weights_df), intercept)


class _Season:
    """Training data: entries exploded to one row per team member, and a zero-initialised weight table."""

    def __init__(self, entries: DataFrame):
        answered_df = repartition_without_coalescing(
            _filter_answered_entries(entries), *ENTRY_KEYS
        )
        compact_answers = F.col("answers").cast("array<tinyint>")
        answered_df = materialize(
            answered_df.select(
                *ENTRY_KEYS, "players", "first_question", compact_answers
            )
        )
        self._seats = answered_df.withColumn("entity_id", F.explode("players")).drop(
            "players"
        )
        players_df = self._seats.select(
            F.lit(None).cast("long"),
            "entity_id",
            F.array_size(F.array_compact("answers")),
        )
        questions_df = answered_df.select(
            "*", F.posexplode("answers").alias("at", "answer")
        ).select(
            "tourn_id",
            F.col("first_question") + F.col("at"),
            F.nvl2("answer", F.array_size("players"), F.lit(0)),
        )
        by_entity = (
            players_df.union(questions_df).toDF(*ENTITY_KEYS, "n").groupBy(ENTITY_KEYS)
        )
        self.zeros, self._small = checkpoint_and_check_size(
            by_entity.agg(F.sum("n").alias("n_answers"), F.lit(0.0).alias("weight"))
        )
        self._hot = {
            key: None if self._small else HotKeys.of(self._seats, [key])
            for key in ENTITY_KEYS
        }

    def weighted(self, ratings: Ratings, by_team: bool) -> DataFrame:
        """Join the current weights to the entries, returning one row per team if ``by_team``, else one per member.

        Each row has ``members`` (player ids and weights), ``answers`` and ``sheet`` (ordered question weights).
        """
        members_df = self._joined(
            self._seats, ratings.players.select("entity_id", "weight"), "entity_id"
        )
        member = F.struct("entity_id", "weight")
        entry_cols = [*ENTRY_KEYS, "first_question", "answers"]
        if by_team:
            rows = (
                repartition_without_coalescing(members_df, *ENTRY_KEYS)
                .groupBy(entry_cols)
                .agg(F.collect_list(member).alias("members"))
            )
        else:
            rows = members_df.select(*entry_cols, F.array(member).alias("members"))
        question_weights_df = ratings.questions.groupBy("tourn_id").agg(
            collect_in_order("weight", "entity_id").alias("sheet")
        )
        return self._joined(rows, question_weights_df, "tourn_id")

    def _joined(
        self, rows: DataFrame, weights_df: DataFrame, join_key: str
    ) -> DataFrame:
        return lookup_join(
            rows, weights_df, join_key, small=self._small, hot=self._hot[join_key]
        )


class _AnswerBatch:
    """A batch of :meth:`_Season.weighted` rows, flattened to one array element per (member, non-null answer) pair."""

    def __init__(self, batch: pa.RecordBatch, intercept: float):
        # Members and answers are indexed by their position in the flattened batch, not within their own row.
        member_rows, answer_rows = (
            pc.list_parent_indices(batch[name]).to_numpy()
            for name in ("members", "answers")
        )
        player_ids, skills = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        easiness = batch["sheet"].flatten().to_numpy()
        answers = batch["answers"].flatten().fill_null(-1).to_numpy()
        offsets = np.searchsorted(answer_rows, np.arange(batch.num_rows + 1))
        question_ids = (batch["first_question"].to_numpy() - offsets[:-1])[
            answer_rows
        ] + np.arange(len(answers))

        answers_by_member = pa.LargeListArray.from_arrays(
            offsets, np.arange(len(answers))
        ).take(member_rows)
        member_idx = pc.list_parent_indices(answers_by_member).to_numpy()
        answer_idx = answers_by_member.flatten().to_numpy()
        is_answered = answers[answer_idx] >= 0
        member_idx = member_idx[is_answered]
        self.mark = answer_idx[is_answered]
        self.right = answers[self.mark]
        self.chance = 1 / (
            1 + np.exp(-(intercept + skills[member_idx] + easiness[self.mark]))
        )
        self._sides = {
            "player": (
                member_idx,
                pa.nulls(len(skills), pa.int64()),
                player_ids,
                skills,
            ),
            "question": (
                self.mark,
                batch["tourn_id"].take(answer_rows),
                question_ids,
                easiness,
            ),
        }

    def totals(self, side: str, *values: np.ndarray) -> list:
        """Aggregate by player or question, returning the key, weight, answer count and the sum of each of ``values``."""
        entity_idx, tourn_ids, entity_ids, weights = self._sides[side]
        unique_ids, first_idx, inverse = np.unique(
            entity_ids, return_index=True, return_inverse=True
        )
        sums = (
            np.bincount(inverse[entity_idx], value, len(unique_ids))
            for value in (None, *values)
        )
        return [
            tourn_ids.take(first_idx),
            *map(pa.array, (unique_ids, weights[first_idx], *sums)),
        ]


def _filter_answered_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with at least one non-null answer; the others have no recorded result."""
    return entries.filter(F.array_max("answers").isNotNull())


def _split_global_and_tournament_weights(
    weights_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    return weights_df.filter("tourn_id IS NULL"), weights_df.filter(
        "tourn_id IS NOT NULL"
    )


def _aggregate_newton_terms(
    members_df: DataFrame, side: str, intercept: float
) -> DataFrame:
    """Sum the log loss and its first and second derivatives per player or question, depending on ``side``."""

    def compute_partial_sums(batch: pa.RecordBatch) -> list:
        answers = _AnswerBatch(batch, intercept)
        gradient = answers.chance - answers.right
        return answers.totals(
            side,
            -np.log1p(-np.abs(gradient)),
            gradient,
            answers.chance * (1 - answers.chance),
        )

    schema = f"{_WEIGHT_SCHEMA}, n_answers bigint, loss double, slope double, curvature double"
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_answers", "loss", "slope", "curvature")
    )
    return (
        map_batches(members_df, compute_partial_sums, schema)
        .groupBy(ENTITY_KEYS)
        .agg(F.max("weight").alias("weight"), *sum_exprs)
    )


def _compute_credit_updates(
    teams_df: DataFrame, intercept: float, learning_rate: float
) -> DataFrame:
    """Return partial weight updates: ``learning_rate * (credit - predicted probability)``, summed per batch."""

    def compute_partial_updates(batch: pa.RecordBatch) -> list:
        answers = _AnswerBatch(batch, intercept)
        prob_any_correct = -np.expm1(
            np.bincount(answers.mark, np.log1p(-answers.chance))
        )[answers.mark]
        answer_updates = (
            learning_rate * answers.chance * (answers.right / prob_any_correct - 1)
        )
        column_pairs = zip(
            answers.totals("player", answer_updates),
            answers.totals("question", answer_updates),
        )
        tourn_ids, entity_ids, _, _, weight_updates = map(
            pa.concat_arrays, column_pairs
        )
        return [tourn_ids, entity_ids, weight_updates]

    return map_batches(teams_df, compute_partial_updates, _WEIGHT_SCHEMA)
