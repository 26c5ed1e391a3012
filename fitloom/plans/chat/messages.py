"""Rate limiting, quiz scoring and answer accuracy for a quiz bot's message log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.metrics import confusion_matrix
from fitloom.sources.tables import SCHEMAS, load_table, table_path
from fitloom.storage import new_scratch_path
from fitloom.streaming.quiz import FIRST, SECOND, QuizJob
from fitloom.streaming.runner import read_file_stream, with_rocksdb_state_store
from fitloom.streaming.throttle import RateLimits, ThrottleJob


def throttle_message_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    min_gap: float = 0.1,
    gap_by_handler: Mapping[str, float] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Rate-limit the messages in Parquet files added since the last run, and return all throttling decisions."""
    job = ThrottleJob(spark, output_dir, RateLimits(min_gap, gap_by_handler or {}))
    job.start(
        _read_update_stream(spark, input_path, files_per_batch)
    ).awaitTermination()
    return job.decisions.read().drop("sent_at")


def stream_throttle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rate-limit the message stream per user and handler, warning a throttled user once per burst."""
    output_dir = output_dir or new_scratch_path(spark, "throttle")
    return throttle_message_files(
        spark, table_path(data_dir, "bot_updates"), output_dir
    )


def score_message_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update quiz state from Parquet files added since the last run, and return all closed quizzes."""
    job = QuizJob(spark, output_dir)
    job.start(
        _read_update_stream(spark, input_path, files_per_batch)
    ).awaitTermination()
    return job.closed_quizzes()


def stream_quiz_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the model and user scores for each completed quiz in the message stream."""
    return score_message_files(
        spark,
        table_path(data_dir, "bot_updates"),
        output_dir or new_scratch_path(spark, "quizzes"),
    )


def quiz_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices and accuracy for the model, and for users before and after seeing its answer."""

    def answer_struct(answerer: str, handler: str, predicted: Column) -> Column:
        answer = F.struct(
            F.lit(answerer).alias("answerer"), predicted.alias("predicted")
        )
        return F.when(F.col("handler_name") == handler, answer)

    user_answer = F.lower("message_text")
    answer_array = F.array(
        answer_struct("model", FIRST, F.col("model_label")),
        answer_struct("first", FIRST, user_answer),
        answer_struct("second", SECOND, user_answer),
    )
    messages = load_table(spark, data_dir, "bot_updates").filter(
        F.col("handler_name").isin(FIRST, SECOND)
    )
    answers = (
        messages.drop("sent_at", "user_id")
        .distinct()
        .select("true_label", F.inline(F.array_compact(answer_array)))
    )
    return confusion_matrix(answers, "true_label", "predicted", by=["answerer"])


def _read_update_stream(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    return read_file_stream(
        with_rocksdb_state_store(spark), path, SCHEMAS["bot_updates"], files_per_batch
    )
