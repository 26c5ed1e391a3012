"""Returns, advantages and the PPO clipped surrogate loss."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.numbers import clip, finite_or_default, floor_div, is_finite
from fitloom.operators.aggregates import standardize

MAX_CHUNK_STEPS = 1024
# Discounts are applied as powers within a chunk and must stay well above the smallest double to avoid underflow.
MIN_DISCOUNT = 1e-150


def episode_returns(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_steps`` and ``episode_return``, the undiscounted sum of finite rewards, for each episode."""
    aggregates = (
        F.count("*").alias("n_steps"),
        F.sum(finite_or_default("reward", 0.0)).alias("episode_return"),
    )
    return log.groupBy(*by, "episode_id").agg(*aggregates)


def summarize_returns(episodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and population standard deviation of the returns from :func:`episode_returns`."""
    return episodes.groupBy(*by).agg(
        F.count("*").alias("n_episodes"),
        F.sum("n_steps").alias("n_steps"),
        F.avg("episode_return").alias("mean_return"),
        F.stddev_pop("episode_return").alias("std_return"),
    )


def lambda_returns(
    log: DataFrame,
    value: str,
    gamma: float = 0.99,
    lam: float = 0.92,
    chunk_steps: int = MAX_CHUNK_STEPS,
) -> DataFrame:
    """Add ``lambda_return = reward + gamma * ((1 - lam) * next value + lam * next return)`` and ``advantage``.

    Missing rewards and values are treated as 0. The recurrence is linear, so episodes of any length can be split into
    chunks: each is computed with a window function, and combining them needs only one summary row per chunk.
    """
    decay = gamma * lam
    if decay < 1:
        chunk_steps = min(
            chunk_steps, 1 + int(math.log(MIN_DISCOUNT, decay)) if decay else 1
        )
    reward = finite_or_default("reward", 0.0)
    estimate = finite_or_default(value, 0.0)
    chunk_window = Window.partitionBy("episode_id", "_chunk")
    reverse_window = chunk_window.orderBy(F.desc("step_no"))
    steps_left = F.col("_later")
    length = F.col("_length")
    steps = (
        log.withColumn(
            "_chunk", floor_div(F.col("step_no").cast("long"), chunk_steps)
        ).withColumns(
            {
                "_later": F.row_number().over(reverse_window) - 1,
                "_length": F.count("*").over(chunk_window),
            }
        )
        # Each step's contribution to the previous step's return, discounted to the start of the chunk.
        .withColumn(
            "_handed",
            (gamma * (1 - lam) * estimate + decay * reward)
            * decay ** (length - 1 - steps_left),
        )
    )
    suffix_sum = F.sum("_handed").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = steps.withColumn(
        "_inside",
        F.when(steps_left > 0, suffix_sum / decay ** (length - steps_left)).otherwise(
            0.0
        ),
    )
    joined_df = partial_df.join(
        _compute_chunk_carryover(steps, decay), ["episode_id", "_chunk"], "left"
    )
    lambda_return = (
        reward + F.col("_inside") + decay**steps_left * F.zeroifnull("_inflow")
    )
    return joined_df.select(
        *log.columns,
        lambda_return.alias("lambda_return"),
        (lambda_return - estimate).alias("advantage"),
    )


def clipped_surrogate(
    log: DataFrame, by: Sequence[str] = (), margin: float = 0.4
) -> DataFrame:
    """Compute the PPO losses per group from each step's ``advantage``, ``old_prob`` and ``new_prob``."""
    valid_steps = log.filter(
        is_finite("old_prob") & (F.col("old_prob") > 0) & is_finite("new_prob")
    )
    ratios = valid_steps.select(
        *by, "advantage", (F.col("new_prob") / F.col("old_prob")).alias("ratio")
    )
    norm_advantage = F.col("gain")
    actor_loss = -F.avg(
        F.least(
            F.col("ratio") * norm_advantage,
            clip("ratio", 1 - margin, 1 + margin) * norm_advantage,
        )
    )
    critic_loss = F.avg(F.col("advantage") ** 2) / 2
    losses = (
        actor_loss.alias("actor_loss"),
        critic_loss.alias("critic_loss"),
        (actor_loss + critic_loss).alias("total_loss"),
    )
    return (
        standardize(ratios, "advantage", "gain", by)
        .groupBy(*by)
        .agg(F.count("*").alias("n_steps"), *losses)
    )


def _compute_chunk_carryover(steps: DataFrame, decay: float) -> DataFrame:
    """For each chunk of a multi-chunk episode, compute the contribution of all later chunks to its last step."""

    def accumulate_carryover(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by([("_chunk", "descending")])
        carryovers = [0.0]
        for contribution, length in zip(
            chunks["handed"].to_pylist()[:-1], chunks["length"].to_pylist()
        ):
            carryovers.append(contribution + decay**length * carryovers[-1])
        return chunks.select(["episode_id", "_chunk"]).append_column(
            "_inflow", pa.array(carryovers)
        )

    chunks = steps.groupBy("episode_id", "_chunk").agg(
        F.sum("_handed").alias("handed"), F.count("*").alias("length")
    )
    multi_chunk_df = chunks.withColumn(
        "chunks", F.count("*").over(Window.partitionBy("episode_id"))
    ).filter("chunks > 1")
    schema = (
        f"episode_id {dict(steps.dtypes)['episode_id']}, _chunk bigint, _inflow double"
    )
    return multi_chunk_df.groupBy("episode_id").applyInArrow(
        accumulate_carryover, schema
    )
