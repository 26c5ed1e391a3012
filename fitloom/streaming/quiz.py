"""Score chat quizzes, which consist of an opening message and a first and second answer to each of five questions.

In-order moves update a per-user state machine in Spark's state store. Late moves and hot keys are replayed in batch.
Replay needs no iteration: valid or not, a first answer means a second answer is expected next, and any other move means
a first answer is expected. Whether a move is in turn therefore depends only on the previous move.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fitloom.operators.joins import semi_join, lookup_join, with_group_aggregates
from fitloom.operators.ordering import Ordered
from fitloom.sources.versioned import VersionedTable
from fitloom.storage import materialize
from fitloom.streaming.history import EVENT_ORDER_COLUMNS, build_late_data_filter
from fitloom.streaming.keyed import fold_by_user
from fitloom.streaming.runner import materialize_batch, start_foreach_batch

OPENING = "choose_mode"
FIRST = "first_answer"
SECOND = "second_answer"
QUESTIONS_PER_QUIZ = 5
MOVE_SCHEMA = "update_id bigint, user_id bigint, sent_at timestamp, handler_name string, model_hit boolean, user_hit boolean"
QUIZ_SCHEMA = """start_update_id bigint, end_update_id bigint, user_id bigint,
    model_score int, first_score int, second_score int"""
# Per-user state: earliest event time, [time, id] of the latest move and opening, and the open quiz's turn count and
# three scores. A late move or hot key sets in_doubt, which forces replay until the next quiz opens.
STATE_SCHEMA = "earliest bigint, latest array<bigint>, opened array<bigint>, tally array<int>, in_doubt boolean"


def extract_quiz_moves(messages: DataFrame) -> DataFrame:
    """Filter to quiz messages and replace their text with correctness flags."""

    def is_correct(answer: Column) -> Column:
        return F.coalesce(answer == F.col("true_label"), F.lit(False))

    return messages.filter(F.col("handler_name").isin(OPENING, FIRST, SECOND)).select(
        "update_id",
        "user_id",
        "sent_at",
        "handler_name",
        is_correct(F.col("model_label")).alias("model_hit"),
        is_correct(F.lower("message_text")).alias("user_hit"),
    )


def assign_turns(moves: DataFrame, questions: int = QUESTIONS_PER_QUIZ) -> DataFrame:
    """Return the openings and valid answers with ``start_update_id`` and ``turn``. ``moves`` must be deduplicated.

    An opening is turn 0 of its quiz and discards any quiz still in progress.
    """
    handler = F.col("handler_name")
    opening_id = F.when(handler == OPENING, F.col("update_id"))
    lagged_df = (
        Ordered.of(moves, EVENT_ORDER_COLUMNS, ["user_id"])
        .previous(previous=handler, start_update_id=opening_id)
        .rows()
    )
    expected_handler = F.when(F.col("previous") == FIRST, SECOND).otherwise(FIRST)
    assigned_df = lagged_df.withColumn(
        "start_update_id", F.coalesce(opening_id, "start_update_id")
    )
    valid_df = assigned_df.filter(
        F.col("start_update_id").isNotNull()
        & handler.isin(F.lit(OPENING), expected_handler)
    )
    # The rank limit is pushed below the shuffle, so extra answers after a quiz ends cannot skew a single task.
    row_number = F.row_number().over(
        Window.partitionBy("start_update_id").orderBy(*EVENT_ORDER_COLUMNS)
    )
    ranked_df = valid_df.withColumn("turn", row_number).filter(
        F.col("turn") <= 2 * questions + 1
    )
    return ranked_df.withColumn("turn", F.col("turn") - 1).drop("previous")


def score_sessions(moves: DataFrame, questions: int = QUESTIONS_PER_QUIZ) -> DataFrame:
    """Score every quiz in ``moves``, which must be deduplicated. Incomplete quizzes have a null ``end_update_id``."""

    def count_correct(handler: str, hit_col: str) -> Column:
        return F.count_if((F.col("handler_name") == handler) & F.col(hit_col)).cast(
            "int"
        )

    return (
        assign_turns(moves, questions)
        .groupBy("start_update_id")
        .agg(
            F.max(F.when(F.col("turn") == 2 * questions, F.col("update_id"))).alias(
                "end_update_id"
            ),
            F.max("user_id").alias("user_id"),
            count_correct(FIRST, "model_hit").alias("model_score"),
            count_correct(FIRST, "user_hit").alias("first_score"),
            count_correct(SECOND, "user_hit").alias("second_score"),
        )
    )


def play_on(
    questions: int, memory: tuple | None, moves: list
) -> tuple[tuple, list[tuple]]:
    """Update one user's quiz state with new moves.

    Return the new state and, for each move, the quiz it closes (if any) and the time to replay from if the move
    cannot be processed incrementally.
    """
    min_time, last_move, last_opening, tally, needs_replay = memory or (
        moves[0].time,
        [],
        [],
        [],
        False,
    )
    results = []
    for move in moves:
        sort_key = [move.time, move.update_id]
        min_time = min(min_time, move.time)
        closed_quiz = None
        horizon = last_opening[0] if [] < last_opening <= sort_key else min_time
        is_in_order = sort_key > last_move and not move.flooded
        if not is_in_order:
            tally, needs_replay = (
                ([], True) if sort_key > last_opening else (tally, needs_replay)
            )
        elif move.handler_name == OPENING:
            tally, needs_replay = [0, 0, 0, 0], False
        elif tally and move.handler_name == (FIRST, SECOND)[tally[0] % 2]:
            deltas = (
                [1, 0, 0, move.user_hit]
                if tally[0] % 2
                else [1, move.model_hit, move.user_hit, 0]
            )
            tally = [total + delta for total, delta in zip(tally, deltas)]
            if tally[0] == 2 * questions:
                closed_quiz, tally = [
                    last_opening[1],
                    move.update_id,
                    move.user_id,
                    *tally[1:],
                ], []
        last_move = max(last_move, sort_key)
        last_opening = (
            max(last_opening, sort_key)
            if move.handler_name == OPENING
            else last_opening
        )
        results.append(
            (closed_quiz, None if is_in_order and not needs_replay else horizon)
        )
    return (min_time, last_move, last_opening, tally, needs_replay), results


class QuizJob:
    """Streaming job that maintains a table of closed quizzes under ``path``.

    There is no quiz timeout or watermark, so all moves are archived as Parquet. The archive is read only for users with
    a late move. A late opening can invalidate a closed quiz, which is retracted by a tombstone row with a null
    ``end_update_id``.
    """

    def __init__(
        self, spark: SparkSession, path: str, questions: int = QUESTIONS_PER_QUIZ
    ):
        self._spark = spark
        self._quizzes = VersionedTable(
            spark, f"{path}/quizzes", QUIZ_SCHEMA, ["start_update_id"], grows=True
        )
        self._archive_path = f"{path}/moves"
        self._progress_path = f"{path}/progress"
        self._questions = questions

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        update_fn = partial(play_on, self._questions)
        moves_df = fold_by_user(
            extract_quiz_moves(messages),
            update_fn,
            STATE_SCHEMA,
            "closed array<bigint>, horizon bigint",
        )
        return start_foreach_batch(
            moves_df, self._absorb, self._progress_path, interval=interval
        )

    def closed_quizzes(self) -> DataFrame:
        """Return the closed quizzes, excluding retracted ones."""
        return self._quizzes.read().dropna(subset="end_update_id")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the quizzes that a micro-batch closes or changes. A retry only adds duplicates to the archive."""
        moves_df = materialize_batch(
            self._spark, batch_df, f"{self._archive_path}/{batch_id}-{uuid.uuid4().hex}"
        )
        if self._quizzes.has(batch_id):
            return
        fields = (
            F.col("closed")[i].alias(name)
            for i, name in enumerate(StructType.fromDDL(QUIZ_SCHEMA).names)
        )
        closed_df = moves_df.dropna(subset="closed").select(*fields)
        if (
            replay_df := self._revisited(moves_df.dropna(subset="horizon"))
        ) is not None:
            closed_df = self._revised(closed_df, materialize(replay_df))
        self._quizzes.commit(closed_df, batch_id)

    def _revisited(self, pending_df: DataFrame) -> DataFrame | None:
        """Read the archived moves to replay, starting at the quiz that contains each user's earliest pending move."""
        sort_key = F.struct(*EVENT_ORDER_COLUMNS)
        late_df = pending_df.groupBy("user_id").agg(
            F.min(sort_key).alias("earliest"), F.min("horizon").alias("horizon")
        )
        if (history_filter := build_late_data_filter(late_df)) is None:
            return None
        archive_df = self._spark.read.schema(MOVE_SCHEMA).parquet(
            self._archive_path, recursiveFileLookup=True
        )
        history_df = lookup_join(
            archive_df.filter(history_filter), late_df, "user_id", spread_by="update_id"
        )
        recent_df = (
            history_df.filter(F.unix_micros("sent_at") >= F.col("horizon"))
            .drop("horizon")
            .distinct()
        )
        last_opening = F.max(
            F.when(
                (F.col("handler_name") == OPENING) & (sort_key < F.col("earliest")),
                sort_key,
            )
        )
        bounded_df = with_group_aggregates(
            recent_df, ["user_id"], reopened=last_opening
        )
        return bounded_df.filter(sort_key >= F.coalesce("reopened", "earliest")).drop(
            "earliest", "reopened"
        )

    def _revised(self, closed_df: DataFrame, replay_df: DataFrame) -> DataFrame:
        """Replace the replayed quizzes in ``closed_df`` with upserts and tombstones relative to the output table."""
        key = "start_update_id"
        rescored_df = materialize(score_sessions(replay_df, self._questions).dropna())
        openings_df = replay_df.filter(F.col("handler_name") == OPENING).select(
            F.col("update_id").alias(key)
        )
        existing_df = semi_join(self.closed_quizzes(), openings_df, key)
        tombstones_df = existing_df.join(rescored_df, key, "left_anti").withColumn(
            "end_update_id", F.lit(None)
        )
        return (
            closed_df.join(openings_df, key, "left_anti")
            .unionByName(rescored_df.subtract(existing_df))
            .unionByName(tombstones_df)
        )
