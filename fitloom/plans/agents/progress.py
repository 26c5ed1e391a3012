"""Performance metrics for reinforcement learning training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import is_finite
from fitloom.operators.curves import flag_best_epochs, learning_curves
from fitloom.operators.metrics import roc_curve
from fitloom.operators.ordering import block_mean, running_mean
from fitloom.operators.trajectories import returns
from fitloom.plans.agents.log import load_distinct_steps
from fitloom.session import run_concurrently, repartition_without_coalescing
from fitloom.sources.delimited import write_delimited
from fitloom.storage import materialize, new_scratch_path


def episode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and dispersion of episode returns for each run."""
    return returns.summarize_returns(_load_episode_returns(spark, data_dir), ["run_id"])


def running_episode_reward(
    spark: SparkSession, data_dir: str, block_size: int = 20
) -> DataFrame:
    """Compute each run's cumulative mean return per episode, and the mean of each complete block of episodes."""
    episodes = _load_episode_returns(spark, data_dir).drop("n_steps")
    return running_mean(episodes, ["episode_id"], "episode_return", ["run_id"]).select(
        "run_id",
        "episode_id",
        F.col("row_no").alias("episode_no"),
        "episode_return",
        "running_mean",
        block_mean("row_no", "episode_return", block_size, ["run_id"]).alias(
            "block_mean"
        ),
    )


def run_learning_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean training and validation reward per run and epoch, and flag each run's best epoch.

    Writes ``curves`` as semicolon-delimited files partitioned by run, and a ``summary`` of the best epochs.
    """
    output_dir = output_dir or new_scratch_path(spark, "learning-curves")
    steps = load_distinct_steps(
        spark,
        data_dir,
        "run_id",
        "epoch_no",
        "phase",
        "reward",
        where=is_finite("reward"),
    )
    episodes = steps.groupBy("run_id", "epoch_no", "phase", "episode_id").agg(
        F.avg("reward").alias("reward"), F.count("*").alias("steps")
    )
    curves = learning_curves(
        episodes, ["run_id", "epoch_no"], "phase", "reward", "steps"
    )
    flagged = materialize(
        flag_best_epochs(
            repartition_without_coalescing(curves, "run_id"),
            "run_id",
            "epoch_no",
            "val_mean",
        )
    )
    run_concurrently(
        spark,
        lambda: write_delimited(
            flagged, f"{output_dir}/curves", sep=";", partition_by=["run_id"]
        ),
        lambda: write_delimited(
            flagged.filter("is_best").select(curves.columns),
            f"{output_dir}/summary",
            sep=";",
        ),
    )
    return flagged


def roc_curve_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and AUC of the critic's value estimate as a predictor of positive reward."""
    has_finite_values = is_finite("reward") & is_finite("critic_value")
    steps = load_distinct_steps(
        spark, data_dir, "reward", "critic_value", where=has_finite_values
    )
    return roc_curve(steps, F.col("reward") > 0, "critic_value")


def _load_episode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.episode_returns(
        load_distinct_steps(spark, data_dir, "run_id", "reward"), ["run_id"]
    )
