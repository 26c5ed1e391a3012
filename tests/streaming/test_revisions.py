"""Tests for individual micro-batches against persisted state. The chat messages are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fitloom.arrow import create_local_df
from fitloom.plans import chat
from fitloom.session import run_concurrently
from fitloom.sources.tables import SCHEMAS
from fitloom.streaming import history, keyed
from fitloom.streaming.quiz import QuizJob
from fitloom.streaming.runner import read_file_stream, with_rocksdb_state_store
from fitloom.streaming.throttle import (
    MESSAGE_COLUMNS,
    RateLimits,
    ThrottleJob,
    throttle,
)
from tests.streaming.test_stored_results import closed_quizzes
from tests.support import assert_rows

START = datetime(2022, 1, 1, tzinfo=UTC)


def messages(spark, users=(1,), **handlers):
    """Build a DataFrame of messages for each user from per-handler offsets, in seconds after ``START``.

    For user 1, the offset is also the message's ``update_id``.
    """
    rows = [
        (
            offset + 10_000 * (user - 1),
            START + timedelta(seconds=offset),
            user,
            name,
            "Yes",
            "yes",
            "no",
        )
        for user in users
        for name, offsets in handlers.items()
        for offset in offsets
    ]
    return create_local_df(spark, rows, SCHEMAS["bot_updates"])


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that runs a job on one new message file as a micro-batch and returns its state metrics."""

    def run_batch(job, df=None, **handlers):
        (messages(spark, **handlers) if df is None else df).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        query = job.start(
            read_file_stream(
                with_rocksdb_state_store(spark), input_dir, SCHEMAS["bot_updates"]
            )
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    input_dir = str(tmp_path / "inbox")
    return run_batch


def count_rows_written(table_dir, version):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table_dir).glob(f"changes-*/{version}-*/*.parquet")
    )


def test_late_message_updates_only_affected_decisions(spark, deliver, out):
    job = ThrottleJob(spark, out, RateLimits(default=0.5, by_handler={"help": 5}))
    deliver(job, help=[0, 2, 10, 11, 30], start=[40, 41])
    deliver(job, help=[6, 30])
    deliver(job)
    exceeded = {0: 1, 2: 2, 6: 3, 10: 4, 11: 5, 30: 1, 40: 1, 41: 1}
    expected = [
        (update_id, count == 1, count, count == 2)
        for update_id, count in exceeded.items()
    ]
    assert_rows(
        job.decisions.read().select("update_id", "accepted", "exceeded", "warned"),
        expected,
    )
    assert [
        count_rows_written(f"{out}/decisions", version) for version in range(3)
    ] == [7, 3, 0]


def test_open_quiz_survives_restart_and_late_start_event_retracts_result(
    spark, deliver, out
):
    def run_quiz_batch(**handlers):
        deliver(job := QuizJob(spark, out, questions=1), **handlers)
        return job.closed_quizzes()

    assert_rows(run_quiz_batch(choose_mode=[0], first_answer=[1]), [])
    assert_rows(run_quiz_batch(second_answer=[5]), [(0, 5, 1, 0, 1, 1)])
    assert_rows(
        run_quiz_batch(second_answer=[5, 7], first_answer=[6]), [(0, 5, 1, 0, 1, 1)]
    )
    assert count_rows_written(f"{out}/quizzes", 2) == 0
    assert_rows(run_quiz_batch(choose_mode=[3]), [(3, 7, 1, 0, 1, 1)])


def corrupt_files(*folders):
    """Corrupt every Parquet file under the given directories so that any job reading one fails."""
    for folder in folders:
        for file in Path(folder).rglob("*.parquet"):
            file.write_bytes(b"spoilt")


def test_on_time_batch_does_not_read_past_decisions_or_other_users_state(
    spark, deliver, out
):
    job = ThrottleJob(spark, out, RateLimits(default=5))
    deliver(job, users=range(1, 201), help=[0, 10, 11])
    corrupt_files(f"{out}/decisions")
    state_metrics = deliver(job, help=[12, 30], start=[3])
    assert_rows(
        job.decisions.read_changes(1).select("update_id", "exceeded"),
        [(12, 3), (30, 1), (3, 1)],
    )
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (200, 1)
    assert state_metrics.customMetrics["rocksdbGetCount"] <= 2
    assert state_metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0


def test_on_time_batch_does_not_read_history_and_clears_closed_quiz_state(
    spark, deliver, out
):
    def read_quiz_state():
        return (
            spark.read.load(f"{out}/progress", "statestore")
            .first()
            .value.groupState.tally
        )

    job = QuizJob(spark, out, questions=1)
    deliver(job, choose_mode=[0, 3], first_answer=[1, 4, 5], second_answer=[2])
    assert read_quiz_state() == [1, 0, 1, 0]
    corrupt_files(f"{out}/moves", f"{out}/quizzes")
    deliver(job, second_answer=[6])
    assert count_rows_written(f"{out}/quizzes", 1) == 1 and read_quiz_state() == []


def test_hot_keys_and_late_rows_in_small_arrow_batches_match_batch_result(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(keyed, "MIN_FLOOD_ROWS", 12)
    monkeypatch.setattr(history, "OWN_HORIZONS", 1)
    monkeypatch.setattr(history, "NAMED_USERS", 3)
    rng = random.Random(0)
    input_dir = str(tmp_path / "inbox")
    handlers = ["choose_mode", "first_answer", "second_answer", None]

    def make_message(index):
        user = rng.choices(range(8), [7, 1, 1, 1, 1, 1, 1, 1])[0]
        handler = rng.choices(handlers, [1, 12, 12, 1])[0]
        return (
            2**60 + index,
            START + timedelta(seconds=index // 2),
            user,
            handler,
            *rng.choices("ab", k=3),
        )

    rows = list(map(make_message, range(2400)))
    rows_by_arrival = sorted(
        rows + rows[::50],
        key=lambda row: row[0] + rng.randrange(700) * (rng.random() < 0.01),
    )
    for start in range(0, len(rows_by_arrival), 650):
        batch_df = create_local_df(
            spark, rows_by_arrival[start : start + 650], SCHEMAS["bot_updates"]
        )
        batch_df.coalesce(1).write.parquet(input_dir, mode="append")
    full_df = create_local_df(spark, rows, SCHEMAS["bot_updates"])
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    decisions, quizzes = run_concurrently(
        spark,
        lambda: chat.throttle_message_files(
            stream_session, input_dir, f"{out}/limits", min_gap=9, files_per_batch=1
        ),
        lambda: chat.score_message_files(
            stream_session, input_dir, f"{out}/quizzes", files_per_batch=1
        ),
    )
    assert_rows(
        decisions,
        throttle(full_df.select(MESSAGE_COLUMNS), RateLimits(9))
        .drop("sent_at")
        .collect(),
    )
    assert_rows(quizzes, closed_quizzes(full_df.collect()))
    assert quizzes.count() > 20


def test_burst_count_continues_across_partitions(spark, many_tasks):
    burst_df = messages(
        spark, help=[*range(300), *range(400, 420)], start=[1000, 1001]
    ).select(MESSAGE_COLUMNS)
    expected = [(i, i % 400 + 1) for i in (*range(300), *range(400, 420))] + [
        (1000, 1),
        (1001, 2),
    ]
    assert_rows(
        throttle(burst_df, RateLimits(default=5)).select("update_id", "exceeded"),
        expected,
    )
