"""Learning curves from training logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.numbers import round_for_ranking


def learning_curves(
    batches_df: DataFrame,
    keys: Sequence[str],
    phase: str,
    value: str,
    weight: str,
    phases: Sequence[str] = ("train", "val"),
) -> DataFrame:
    """Average batch metrics per run and epoch (``keys``).

    ``<phase>_mean`` is the unweighted mean, and ``<phase>_weighted`` is weighted by batch size (``weight``).
    """

    def in_phase(name: str, column: Column) -> Column:
        return F.when((F.col(phase) == name) & F.col(value).isNotNull(), column)

    def weighted_mean(name: str) -> Column:
        return F.try_divide(
            F.sum(in_phase(name, F.col(value) * F.col(weight))),
            F.sum(in_phase(name, F.col(weight))),
        )

    means = (
        F.avg(in_phase(name, F.col(value))).alias(f"{name}_mean") for name in phases
    )
    weighted_means = (weighted_mean(name).alias(f"{name}_weighted") for name in phases)
    return (
        batches_df.filter(F.col(phase).isin(*phases))
        .groupBy(*keys)
        .agg(*means, *weighted_means)
    )


def flag_best_epochs(
    curves_df: DataFrame, run: str, epoch: str, metric: str, mode: str = "max"
) -> DataFrame:
    """Flag epochs that are strictly better than all earlier ones as ``improved``, and the last of them as ``is_best``.

    ``mode`` is ``max`` for scores and ``min`` for losses. Each window partition holds one row per epoch of a run.
    """
    score = round_for_ranking(metric) * {"max": 1, "min": -1}[mode]
    epoch_window = Window.partitionBy(run).orderBy(epoch)
    prior_best = F.max(score).over(
        epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = curves_df.withColumn(
        "improved", score.isNotNull() & (prior_best.isNull() | (score > prior_best))
    )
    best_epoch = F.max(F.when(F.col("improved"), F.col(epoch))).over(
        Window.partitionBy(run)
    )
    return flagged_df.withColumn("is_best", F.col(epoch).eqNullSafe(best_epoch))
