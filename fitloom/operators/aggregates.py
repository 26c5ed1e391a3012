"""Grouped aggregations. All use partial aggregation before the shuffle, so a skewed key costs one row per task."""

from bisect import bisect
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax, collect_in_order, indices
from fitloom.functions.numbers import (
    ColumnOrName,
    as_column,
    finite_or_default,
    floor_div,
    is_finite,
)
from fitloom.operators.joins import with_group_aggregates
from fitloom.operators.ordering import with_prefix_sums

# Stands in for log(0): exp() of this value underflows to 0 in double precision.
LOG_ZERO_FLOOR = -800.0
MAX_FETCHED_VALUES = 5000


def moments(df: DataFrame, value: str, by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Compute the count ``n``, ``mean`` and population ``variance`` of the finite values. Supports streaming."""
    aggs = (
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
    )
    return df.filter(is_finite(value)).groupBy(*by).agg(*aggs)


def merge_moments(moments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial results of :func:`moments`. The total variance is within-chunk plus between-chunk variance."""
    n, mean = F.col("n"), F.col("mean")
    pooled_df = with_group_aggregates(
        moments_df.filter(n > 0), by, pooled=F.sum(n * mean) / F.sum(n)
    )
    mean_squared_deviation = F.col("variance") + (mean - F.col("pooled")) ** 2
    return pooled_df.groupBy(*by).agg(
        F.count("*").alias("n_chunks"),
        F.sum(n).alias("n"),
        F.max("pooled").alias("mean"),
        (F.sum(n * mean_squared_deviation) / F.sum(n)).alias("variance"),
    )


def frequencies(
    df: DataFrame, by: Sequence[str], distinct_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the row count ``frequency``, the exact ``n_distinct`` and any extra aggregates per group."""
    counts = (
        F.count("*").alias("frequency"),
        F.count_distinct(distinct_col).alias("n_distinct"),
    )
    return df.groupBy(*by).agg(*counts, *extra_aggs)


def with_days_before_latest(
    df: DataFrame, reference_col: str, **date_cols: str
) -> DataFrame:
    """Add one column per keyword with the days from its date column to the global maximum of ``reference_col``."""
    dated_df = with_group_aggregates(df, _latest=F.max(reference_col))
    return dated_df.withColumns(
        {name: F.datediff("_latest", col) for name, col in date_cols.items()}
    ).drop("_latest")


def event_span(events: DataFrame, key: str, date_col: str) -> DataFrame:
    """Compute ``frequency``, the ``first`` and ``last`` date and ``days_active`` per key. Supports streaming."""
    date_bounds = (F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    spans_df = events.groupBy(key).agg(F.count("*").alias("frequency"), *date_bounds)
    return spans_df.withColumn("days_active", F.datediff("last", "first"))


def activity_span(
    events: DataFrame, key: str, date_col: str, actor_col: str
) -> DataFrame:
    """Compute each key's event count, distinct actor count, days active and days since its first and last event.

    Recency is measured from the latest date in the table.
    """
    spans_df = frequencies(
        events,
        [key],
        actor_col,
        F.min(date_col).alias("first"),
        F.max(date_col).alias("last"),
    )
    recency_df = with_days_before_latest(
        spans_df, "last", days_since_first="first", days_since_last="last"
    )
    return recency_df.withColumn("days_active", F.datediff("last", "first")).drop(
        "first", "last"
    )


def availability_ratio(
    calendar_df: DataFrame, key: str, date_col: str, is_free: Column
) -> DataFrame:
    """Compute each key's ratio of busy to free days (1 if all days are busy) and how long it was listed.

    Rows where ``is_free`` is null count as neither busy nor free.
    """
    spans_df = calendar_df.groupBy(key).agg(
        F.count_if(~is_free).alias("busy_days"),
        F.count_if(is_free).alias("free_days"),
        F.min(date_col).alias("first"),
        F.max(date_col).alias("last"),
    )
    ratios_df = spans_df.withColumns(
        {
            "popularity": F.coalesce(
                F.try_divide("busy_days", "free_days"),
                F.when(F.col("busy_days") > 0, 1.0),
            ),
            "presence_days": F.datediff("last", "first"),
        }
    )
    return with_days_before_latest(ratios_df, "last", days_before_latest="last").drop(
        "first", "last"
    )


def concat_text(df: DataFrame, key: str, text: str, order: Sequence[str]) -> DataFrame:
    """Concatenate each key's non-null texts in order into a space-separated ``full_text``, counted in ``n_texts``.

    Range partitioning lets many tasks sort and concatenate a large group. Only the partial strings are merged in
    one task, because the result is a single value. Spark limits a value to 2 GB.
    """
    sliced = (
        df.select(key, text, *order)
        .repartitionByRange(key, *order)
        .withColumn("slice", F.spark_partition_id())
    )
    partials_df = sliced.groupBy(key, "slice").agg(
        F.count(text).alias("n_texts"),
        F.array_join(collect_in_order(text, *order), " ").alias("piece"),
    )
    partial_text = F.when(F.col("n_texts") > 0, F.col("piece"))
    return partials_df.groupBy(key).agg(
        F.sum("n_texts").alias("n_texts"),
        F.array_join(collect_in_order(partial_text, "slice"), " ").alias("full_text"),
    )


def noisy_or(probability: ColumnOrName) -> Column:
    """Return an aggregate for the probability that at least one of a group's independent events occurs.

    The log probabilities are summed as decimals, so the result is exactly the same for any row order.
    """
    log_failure = F.when(as_column(probability) >= 1, LOG_ZERO_FLOOR).otherwise(
        F.log1p(-as_column(probability))
    )
    return -F.expm1(F.sum(log_failure.cast("decimal(28, 24)")))


def pivot_mean(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value: str,
    aliases: Mapping[Any, str],
) -> DataFrame:
    """Pivot from long to wide format, averaging ``value``.

    ``aliases`` maps the values of ``pivot_col`` to output column names. Missing combinations are null.
    """
    if not aliases:
        return df.select(index_col).distinct()
    return (
        df.groupBy(index_col)
        .pivot(pivot_col, list(aliases))
        .avg(value)
        .toDF(index_col, *aliases.values())
    )


def histogram(
    df: DataFrame, value: str, bins: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins between each group's minimum and maximum, including empty bins.

    The last bin includes the maximum. A constant group gets a range of width 1 centred on its value.
    """
    counts_df = (
        df.filter(is_finite(value))
        .groupBy(*by, F.col(value).cast("double").alias("value"))
        .count()
    )
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = with_group_aggregates(
        counts_df, by, low=F.min("value") - margin, high=F.max("value") + margin
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    bin_index = F.least(
        F.floor((F.col("value") - low) * bins / span), F.lit(bins - 1)
    ).cast("int")
    group_cols = [*by, "low", "high"]
    observed_df = bounds_df.select(*group_cols, bin_index.alias("bin_no"), "count")
    zeros_df = (
        bounds_df.select(*group_cols)
        .distinct()
        .select(*group_cols, F.explode(indices(F.lit(bins))), F.lit(0))
    )
    binned_df = (
        observed_df.union(zeros_df)
        .groupBy(*group_cols, "bin_no")
        .agg(F.sum("count").alias("n"))
    )
    edges = (
        (low + bin_no * span / bins).alias("bin_from"),
        (low + (bin_no + 1) * span / bins).alias("bin_to"),
    )
    return binned_df.select(*by, "bin_no", *edges, "n")


def ensemble_scores(
    df: DataFrame, keys: Sequence[str], scores: str, *aggs: Column, how: str = "mean"
) -> DataFrame:
    """Combine each key's per-model score vectors by element-wise ``mean`` or ``sum``; ``best`` is the argmax."""
    if how not in ("mean", "sum"):
        raise ValueError(f"Scores combine by 'mean' or 'sum', not {how!r}.")
    grouped_df = df.groupBy(*keys).agg(
        F.collect_list(scores).cast("array<array<double>>").alias("_models"), *aggs
    )
    model_scores = F.col("_models")
    n_models = F.array_size("_models")
    combined = F.aggregate(
        F.slice(model_scores, 2, n_models),
        F.get(model_scores, 0),
        lambda acc, x: F.zip_with(acc, x, F.try_add),
    )
    if how == "mean":
        combined = F.transform(combined, lambda total: total / n_models)
    scored_df = grouped_df.withColumns({"n_models": n_models, scores: combined})
    return scored_df.withColumn("best", argmax(scores)).drop("_models")


def standardize(
    df: DataFrame,
    value: str,
    output_col: str,
    by: Sequence[str] = (),
    eps: float = 1e-8,
) -> DataFrame:
    """Add the per-group z-score, ``(value - mean) / (population standard deviation + eps)``."""
    stats_df = with_group_aggregates(
        df, by, _mean=F.avg(value), _std=F.stddev_pop(value)
    )
    z_score = F.try_divide(F.col(value) - F.col("_mean"), F.col("_std") + eps)
    return stats_df.withColumn(output_col, z_score).drop("_mean", "_std")


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the interpolated median of each column's finite values.

    Spark's ``median`` gathers all distinct values in one task. This counts them in parallel and, if there are too
    many to collect to the driver, locates the median with prefix sums.
    """
    if not columns:
        return {}
    counts = (
        _unpivot_finite_values(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .count()
    )
    if (
        len(rows := counts.orderBy("feature", "value").take(MAX_FETCHED_VALUES + 1))
        <= MAX_FETCHED_VALUES
    ):
        return {
            column: _median_from_counts(
                [row[1:] for row in rows if row.feature == column]
            )
            for column in columns
        }
    ranked_df = with_prefix_sums(counts, ["value"], ["count"], by=["feature"])
    offset = F.col("count_before")
    total = F.col("count_total")
    middle_df = ranked_df.filter(
        (offset <= floor_div(total, 2))
        & (offset + F.col("count") > floor_div(total - 1, 2))
    )
    return dict.fromkeys(columns) | dict(
        middle_df.groupBy("feature").agg(F.avg("value")).collect()
    )


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 1e-4
) -> DataFrame:
    """Compute each column's finite count, missing count and approximate median (within ``rank_error``) in one pass."""

    def summarize(column: str) -> Column:
        value = finite_or_default(column)
        return F.struct(
            F.lit(column).alias("feature"),
            F.count(value).alias("n"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.percentile_approx(value, 0.5, round(1 / rank_error)).alias(
                "median_value"
            ),
        )

    return df.agg(F.array(*map(summarize, columns)).alias("summaries")).select(
        F.inline("summaries")
    )


def _median_from_counts(counts: Sequence[tuple[float, int]]) -> float | None:
    cumulative = list(accumulate(count for _, count in counts))
    return (
        sum(counts[bisect(cumulative, (cumulative[-1] - i) // 2)][0] for i in (0, 1))
        / 2
        if counts
        else None
    )


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(finite_or_default(c).alias(c) for c in columns)).unpivot(
        [], list(columns), "feature", "value"
    )
