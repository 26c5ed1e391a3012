"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.plans import chat, datasets
from tests.support import assert_rows, read_table, run_sql


def closed_quizzes(messages):
    """Return completed quizzes and their scores using a reference state machine."""
    open_quizzes, closed = {}, []
    for message in sorted(
        messages, key=lambda message: (message.sent_at, message.update_id)
    ):
        quiz = open_quizzes.get(message.user_id)
        if message.handler_name == "choose_mode":
            open_quizzes[message.user_id] = {
                "start": message.update_id,
                "turn": 0,
                "scores": [0, 0, 0],
            }
        elif (
            quiz
            and message.handler_name
            == ("first_answer", "second_answer")[quiz["turn"] % 2]
        ):
            if message.true_label is not None:
                quiz["scores"][0] += (
                    quiz["turn"] % 2 == 0 and message.model_label == message.true_label
                )
                quiz["scores"][1 + quiz["turn"] % 2] += (
                    message.message_text or ""
                ).lower() == message.true_label
            quiz["turn"] += 1
            if quiz["turn"] == 10:
                closed.append(
                    (quiz["start"], message.update_id, message.user_id, *quiz["scores"])
                )
                del open_quizzes[message.user_id]
    return closed


def deliver_in_batches(run_job, data_dir, table_name, input_dir):
    """Randomly split a table into files of 70%, 20% and 10%, stopping and restarting the job after the first."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    splits = np.split(
        np.random.default_rng(0).permutation(len(table)),
        [len(table) * 7 // 10, len(table) * 9 // 10],
    )
    input_dir.mkdir()
    for file_index, row_indices in enumerate(splits):
        pq.write_table(table.take(row_indices), input_dir / f"{file_index}.parquet")
        if file_index != 1:
            result = run_job(str(input_dir))
    return result


@pytest.mark.parametrize(
    ("job", "name", "whole_table_job"),
    [
        (chat.throttle_message_files, "bot_updates", chat.stream_throttle),
        (datasets.track_event_files, "events", datasets.stream_running_moments),
    ],
)
def test_late_and_duplicate_rows_across_restart(
    spark, tables, tmp_path, out, job, name, whole_table_job
):
    result = deliver_in_batches(
        lambda input_dir: job(spark, input_dir, out, files_per_batch=1),
        tables,
        name,
        tmp_path / "inbox",
    )
    assert_rows(result, run_sql(whole_table_job, tables)[1])


def test_full_table_quiz_scores_match_reference(spark, tables, many_tasks):
    expected = closed_quizzes(read_table(tables, "bot_updates", "update_id"))
    assert_rows(chat.stream_quiz_scores(spark, tables), expected)


def test_late_events_update_quizzes_across_restart(spark, tables, tmp_path, out):
    def run_job(input_dir):
        return chat.score_message_files(spark, input_dir, out, files_per_batch=1)

    result = deliver_in_batches(run_job, tables, "bot_updates", tmp_path / "inbox")
    assert_rows(result, closed_quizzes(read_table(tables, "bot_updates", "update_id")))
