"""Flatten nested tournament results into input tables for the rating models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import empty_if_null
from fitloom.models.ratings import ENTRY_KEYS
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_prefix_sums
from fitloom.session import repartition_without_coalescing
from fitloom.sources.tables import load_table
from fitloom.storage import new_scratch_path, store

# Tournaments are assigned to seasons by start year, in their local time.
SEASON_YEARS = {"train": "2019", "test": "2020"}
ENTRY_SCHEMA = """tourn_id bigint, entry_no int, team_id bigint, players array<bigint>, first_question bigint,
    answers array<int>, total_answers int, season string"""


def split_by_year(
    start_time: Column, years: Mapping[str, str] = SEASON_YEARS
) -> Column:
    """Return the season name for the year of an ISO timestamp string, or null if no season matches."""
    return F.coalesce(
        *(F.when(start_time.startswith(year), season) for season, year in years.items())
    )


def build_season_entries(tournaments: DataFrame) -> DataFrame:
    """Return one row per team entry with a result, in the schema expected by :mod:`fitloom.models.ratings`.

    A tournament's question count is the length of its shortest answer mask. Question IDs are sequential per season.
    """
    season_df = tournaments.withColumn(
        "season", split_by_year(F.col("date_start"))
    ).dropna(subset="season")
    counts = season_df.select(
        "season",
        "tourn_id",
        F.array_min(F.transform("teams.mask", F.length)).alias("n_questions"),
    )
    question_offsets = with_prefix_sums(
        counts, ["tourn_id"], ["n_questions"], by=["season"]
    )
    entries = season_df.select(
        "tourn_id", F.posexplode("teams").alias("entry_no", "entry")
    )
    # Each entry expands to hundreds of answers, so repartition by entry to spread even one tournament across tasks.
    entries = repartition_without_coalescing(
        entries.filter(F.col("entry.mask").isNotNull()), *ENTRY_KEYS
    )
    answers = F.split(F.regexp_replace("entry.mask", "[^01]", "?"), "").try_cast(
        "array<int>"
    )
    return lookup_join(entries, question_offsets, "tourn_id").select(
        "season",
        *ENTRY_KEYS,
        F.col("entry.team.id").alias("team_id"),
        empty_if_null(
            F.array_distinct(F.array_compact("entry.members.player.id"))
        ).alias("players"),
        F.col("n_questions_before").alias("first_question"),
        F.slice(answers, 1, F.col("n_questions")).alias("answers"),
        F.regexp_count("entry.mask", F.lit("1")).alias("total_answers"),
    )


def explode_answers(entries: DataFrame) -> DataFrame:
    """Return one row per entry, player and question, dropping null answers."""
    answers = entries.select(
        "*", F.posexplode("answers").alias("position", "answer")
    ).filter(F.col("answer").isNotNull())
    return answers.select(
        "season",
        "tourn_id",
        "entry_no",
        "team_id",
        F.explode("players").alias("player_id"),
        (F.col("first_question") + F.col("position")).alias("question_id"),
        "answer",
        "total_answers",
    )


def load_entries(
    spark: SparkSession, data_dir: str, seasons_dir: str | None = None
) -> DataFrame:
    """Read the entries saved by :func:`tournament_answer_table` if ``seasons_dir`` is set; otherwise build them."""
    if seasons_dir:
        return spark.read.schema(ENTRY_SCHEMA).parquet(f"{seasons_dir}/entries")
    return build_season_entries(load_table(spark, data_dir, "tournaments"))


def tournament_answer_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``entries`` and exploded ``answers``, partitioned by season, and return one row per player and question."""
    output_dir = output_dir or new_scratch_path(spark, "seasons")
    entries = store(
        load_entries(spark, data_dir), f"{output_dir}/entries", partition_by=["season"]
    )
    return store(
        explode_answers(entries), f"{output_dir}/answers", partition_by=["season"]
    )
