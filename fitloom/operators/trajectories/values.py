"""Q-value estimation from logged steps with ``state``, ``action``, ``reward``, ``next_state`` and ``done``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.joins import (
    lookup_join,
    checkpoint_and_check_size,
    with_group_aggregates,
)
from fitloom.operators.metrics import mse
from fitloom.operators.relational import is_best
from fitloom.storage import truncate_lineage

STATE_ACTION_KEYS = ["state", "action"]


def mean_rewards(log: DataFrame) -> DataFrame:
    """Build an initial Q-table whose ``q_value`` is the mean reward of each state-action pair."""
    return log.groupBy(*STATE_ACTION_KEYS).agg(F.avg("reward").alias("q_value"))


def td_targets(log: DataFrame, q_table: DataFrame, gamma: float = 0.99) -> DataFrame:
    """Add each step's ``q_value``, one-step TD ``target``, ``unmasked_target`` (ignores ``done``) and the overall ``mse``."""
    q_table, small = checkpoint_and_check_size(
        q_table.select(*STATE_ACTION_KEYS, "q_value")
    )
    with_q_values = lookup_join(
        _with_max_next_q(log, q_table, small),
        q_table,
        STATE_ACTION_KEYS,
        "left",
        small=small,
    )
    unmasked = F.col("reward") + gamma * F.zeroifnull("best_next")
    targets = {
        "target": F.when(F.col("done"), F.col("reward")).otherwise(unmasked),
        "unmasked_target": unmasked,
    }
    with_targets = with_q_values.withColumns(targets).drop(
        *STATE_ACTION_KEYS, "next_state", "best_next"
    )
    return with_group_aggregates(with_targets, mse=mse("target", "q_value"))


def fit_q_table(
    log: DataFrame, learning_rate: float = 0.95, gamma: float = 0.1, sweeps: int = 10
) -> DataFrame:
    """Run synchronous Q-learning from zero, returning ``visits``, ``q_value`` and ``is_greedy`` per state and action.

    The log is scanned once and aggregated into distinct transitions, which every sweep reuses.
    """
    next_state = F.when(~F.col("done"), F.col("next_state")).alias("next_state")
    transitions, small = checkpoint_and_check_size(
        log.groupBy(*STATE_ACTION_KEYS, next_state).agg(
            F.count("*").alias("visits"), F.sum("reward").alias("rewards")
        )
    )
    visits = F.sum("visits").alias("visits")
    q_table = transitions.groupBy(*STATE_ACTION_KEYS).agg(
        visits, F.lit(0.0).alias("q_value")
    )
    target_sum = (
        F.col("rewards") + gamma * F.col("visits") * F.zeroifnull("best_next")
    ).alias("targets")
    updated_q = (1 - learning_rate) * F.max("q_value") + learning_rate * F.sum(
        "targets"
    ) / F.sum("visits")
    for sweep in range(sweeps):
        with_targets = _with_max_next_q(transitions, q_table, small).select(
            *STATE_ACTION_KEYS, "visits", target_sum
        )
        combined = with_targets.unionByName(
            q_table.drop("visits"), allowMissingColumns=True
        )
        q_table = truncate_lineage(
            combined.groupBy(*STATE_ACTION_KEYS).agg(
                visits, updated_q.alias("q_value")
            ),
            sweep,
        )
    return q_table.withColumn("is_greedy", is_best("q_value", ["state"], "action"))


def _with_max_next_q(steps: DataFrame, q_table: DataFrame, small: bool) -> DataFrame:
    max_q = q_table.groupBy(F.col("state").alias("next_state")).agg(
        F.max("q_value").alias("best_next")
    )
    return lookup_join(steps, max_q, "next_state", "left", small=small)
