"""Jobs that fit player and question ratings on one season and forecast team ranks for the next.

To reuse the entries saved by ``tournament_answer_table``, pass its output directory to any job as ``seasons_dir``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.models.ratings import ENTRY_KEYS, Ratings, fit_skill_em, fit_skill_ratings
from fitloom.operators.correlation import rank_correlations
from fitloom.operators.joins import lookup_join, checkpoint_and_check_size
from fitloom.operators.relational import top_and_bottom_n
from fitloom.plans.tournaments.seasons import load_entries
from fitloom.sources.delimited import write_delimited
from fitloom.sources.tables import load_table
from fitloom.storage import materialize, new_scratch_path


def player_skill_ratings(
    spark: SparkSession, data_dir: str, seasons_dir: str | None = None
) -> DataFrame:
    """Estimate player skill and question easiness with a logistic model. Higher values mean more correct answers."""
    return fit_skill_ratings(
        _filter_season(load_entries(spark, data_dir, seasons_dir), "train")
    ).to_frame()


def player_skill_em(
    spark: SparkSession,
    data_dir: str,
    seasons_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Estimate skill and easiness by expectation-maximisation, giving less credit to weak players on strong teams."""
    train = _filter_season(load_entries(spark, data_dir, seasons_dir), "train")
    return fit_skill_em(train, iterations).to_frame().drop("n_answers")


def team_rank_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons_dir: str | None = None,
) -> DataFrame:
    """Predict next season's team ranks from player ratings, and correlate them with the actual ranks per tournament.

    Writes the unweighted means of the Spearman and Kendall correlations across tournaments as CSV.
    """
    return _forecast(
        load_entries(spark, data_dir, seasons_dir), fit_skill_ratings, output_dir
    )


def team_rank_forecast_em(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons_dir: str | None = None,
) -> DataFrame:
    """Predict team ranks from expectation-maximisation ratings, for comparison with :func:`team_rank_forecast`."""
    return _forecast(
        load_entries(spark, data_dir, seasons_dir), fit_skill_em, output_dir
    )


def tournament_difficulty(
    spark: SparkSession, data_dir: str, seasons_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Return the ``n`` hardest and ``n`` easiest tournaments by the mean estimated easiness of their questions."""
    easiness = fit_skill_ratings(
        _filter_season(load_entries(spark, data_dir, seasons_dir), "train")
    ).tournament_easiness()
    tournaments = (
        load_table(spark, data_dir, "tournaments")
        .select("tourn_id", "tourn_name")
        .join(easiness, "tourn_id")
    )
    return top_and_bottom_n(
        tournaments, "easiness", "tourn_id", n, sides=("hardest", "easiest")
    )


def _forecast(
    entries: DataFrame, fit: Callable[[DataFrame], Ratings], output_dir: str | None
) -> DataFrame:
    strengths = fit(_filter_season(entries, "train")).team_strengths(
        _filter_season(entries, "test"), "total_answers"
    )

    def rank_by(score_col: str) -> Column:
        # A tournament's entries all come from one input row, so they fit in a single window partition.
        return F.row_number().over(
            Window.partitionBy("tourn_id").orderBy(F.desc(score_col), "entry_no")
        )

    rank_cols = (
        rank_by("total_answers").alias("true_rank"),
        "strength",
        rank_by("strength").alias("predicted_rank"),
    )
    ranked_df = materialize(
        strengths.select(*ENTRY_KEYS, "rated_players", "total_answers", *rank_cols)
    )
    correlations, is_small = checkpoint_and_check_size(
        rank_correlations(ranked_df, "true_rank", "predicted_rank", ["tourn_id"]).drop(
            "n"
        )
    )
    means = correlations.agg(
        F.avg("spearman").alias("mean_spearman"), F.avg("kendall").alias("mean_kendall")
    )
    write_delimited(
        means, output_dir or new_scratch_path(entries.sparkSession, "rank-forecast")
    )
    return lookup_join(ranked_df, correlations, "tourn_id", small=is_small)


def _filter_season(entries: DataFrame, season: str) -> DataFrame:
    return entries.filter(F.col("season") == season)
