"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn
independently from a Poisson distribution with that mean, which covers both downsampling and upsampling.
Counts and order are derived from hashes, so task retries produce the same rows.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.draws import Draws
from fitloom.functions.numbers import safe_divide
from fitloom.llm.corpus import text_or_empty
from fitloom.llm.text_arrays import run_bounds
from fitloom.operators.joins import lookup_join, with_group_aggregates
from fitloom.session import repartition_without_coalescing, get_shuffle_partitions

# A 53-bit uniform draw cannot map to a count further from the mean than this many times (standard deviation + 1).
POISSON_TAIL_WIDTH = 12
COPIES_PER_BUNDLE = 16


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    default_weight: float = 1.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` of the mixture and sampling ``rate`` of each ``source``.

    Shares are proportional to ``weights``. Unlisted sources get ``default_weight``, and null is treated as a regular
    source. The expected size of the mixture is ``epochs`` times that of the input. ``size`` is the per-document size
    expression and defaults to the character count. A source of size 0 cannot fill a share, so its share is 0.
    """
    weights = weights or {}
    if not all(
        0 <= value < math.inf for value in (*weights.values(), default_weight, epochs)
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    doc_size = F.length(text_or_empty()) if size is None else size
    sizes_df = docs.groupBy("source").agg(F.zeroifnull(F.sum(doc_size)).alias("size"))
    weight_rows = ((source, float(weight)) for source, weight in weights.items())
    weights_df = create_local_df(
        docs.sparkSession, weight_rows, "source string, weight double"
    )
    weight = F.when(
        F.col("size") > 0, F.coalesce("weight", F.lit(default_weight))
    ).otherwise(0.0)
    weighted_df = lookup_join(
        sizes_df, weights_df, "source", "left", null_safe=True, small=True
    ).withColumn("weight", weight)
    share = safe_divide(F.col("weight"), F.col("all_weight"), 0.0)
    rate = safe_divide(share * epochs * F.col("all_size"), F.col("size"), 0.0)
    totals_df = with_group_aggregates(
        weighted_df, all_weight=F.sum("weight"), all_size=F.sum("size")
    )
    return totals_df.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, with_draws: bool = False
) -> DataFrame:
    """Resample each row at the ``rate`` of its ``source`` and shuffle all copies into a random order.

    The order is global across partitions, and input columns are unchanged. ``with_draws`` adds or replaces ``rate``,
    ``n_copies``, the zero-based ``copy`` and the ascending ``shuffle_key``. Draws are keyed on ``doc_id``, or on the
    text if the id is null, so duplicate rows get the same number of copies. Sources without a rate are dropped.
    Null, empty and very long texts are copied unchanged. Empty input gives an empty result.
    """
    doc_hash = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    draw_cols = ["rate", "n_copies", "copy", "shuffle_key"] if with_draws else []
    rows_df = docs.drop(*draw_cols).select(
        "source", doc_hash.alias("identity"), F.struct("*").alias("row")
    )
    draws = Draws(seed, "identity")
    joined_df = lookup_join(
        rows_df,
        rates.select("source", "rate"),
        "source",
        null_safe=True,
        spread_by="identity",
    )
    counts_df = joined_df.withColumn(
        "n_copies", poisson_quantile(draws.uniform("copies"), F.col("rate"))
    )
    last_copy = F.col("n_copies") - 1
    bundles_df = counts_df.withColumn(
        "first",
        F.explode(
            F.when(
                last_copy >= 0, _long_sequence(F.lit(0), last_copy, COPIES_PER_BUNDLE)
            )
        ),
    )
    if (rates.agg(F.max("rate")).first()[0] or 0) > COPIES_PER_BUNDLE:
        # Avoid skew: otherwise the few tasks that read a small, heavily upsampled source would write all its copies.
        bundles_df = repartition_without_coalescing(bundles_df, "identity", "first")
    copy_indices = _long_sequence(
        F.col("first"), F.least(last_copy, F.col("first") + COPIES_PER_BUNDLE - 1), 1
    )
    copies_df = bundles_df.withColumn("copy", F.explode(copy_indices))
    keyed_df = copies_df.withColumn("shuffle_key", draws.per("copy").uniform("order"))
    # The keys are uniform, so the range partition bounds are known without the sampling pass of a global sort.
    n_partitions = get_shuffle_partitions(docs)
    partitioned_df = keyed_df.repartitionById(
        n_partitions, F.floor(F.col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("shuffle_key").select(
        "row.*", *draw_cols
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``uniform``. Numerically stable for large means."""

    @F.arrow_udf("long")
    def inverse_cdf(uniforms: pa.Array, means: pa.Array) -> pa.Array:
        uniforms = uniforms.to_numpy()
        means = means.to_numpy()
        counts = np.zeros(len(means), np.int64)
        order = np.argsort(means)
        for indices in np.split(order, run_bounds(means[order])[1:-1]):
            counts[indices] = _poisson_inverse_cdf(uniforms[indices], means[indices[0]])
        return pa.array(counts)

    return inverse_cdf(uniform, mean.cast("double"))


def _long_sequence(start: Column, stop: Column, step: int) -> Column:
    return F.sequence(start.cast("long"), stop, F.lit(step).cast("long"))


def _poisson_inverse_cdf(uniforms: np.ndarray, mean: float) -> np.ndarray | int:
    if mean <= 0:
        return 0
    half_width = POISSON_TAIL_WIDTH * (math.sqrt(mean) + 1)
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width) + 1
    )
    # Apply the recurrence p(k) = p(k - 1) * mean / k in log space. Starting from exp(-mean) would underflow.
    log_pmf = np.append(0.0, np.cumsum(np.log(mean / counts[1:])))
    cumulative = np.cumsum(np.exp(log_pmf - log_pmf.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], uniforms, side="right")]
