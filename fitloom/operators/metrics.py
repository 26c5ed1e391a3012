"""Regression and classification metrics.

Functions that return a column are aggregates: use them in ``agg``, with or without a ``groupBy``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax, array_mean, is_finite_vector
from fitloom.functions.numbers import (
    ColumnOrName,
    as_column,
    finite_or_default,
    is_finite,
)
from fitloom.functions.scores import log_sum_exp
from fitloom.operators.joins import with_group_aggregates
from fitloom.operators.ordering import with_prefix_sums


def mse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Mean squared error."""
    return F.avg((as_column(label) - as_column(prediction)) ** 2)


def rmse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(label, prediction))


def vector_mse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Mean squared error over all elements of equal-length vectors."""
    return F.avg(
        array_mean(
            F.zip_with(label, prediction, lambda a, b: (a.cast("double") - b) ** 2)
        )
    )


def mape(
    label: ColumnOrName, prediction: ColumnOrName, percent: bool = False
) -> Column:
    """Mean absolute relative error, skipping labels that are zero or missing."""
    finite_label = finite_or_default(label)
    return F.avg(
        F.abs(F.try_divide(finite_label - as_column(prediction), finite_label))
    ) * (100 if percent else 1)


def accuracy(
    label: ColumnOrName, prediction: ColumnOrName, weight: Column | int = 1
) -> Column:
    """Fraction of correct predictions among rows with a non-null label. Null predictions count as incorrect."""
    row_weight = F.when(as_column(label).isNotNull(), weight)
    is_correct = as_column(label).eqNullSafe(as_column(prediction)).cast("int")
    return F.try_divide(F.sum(row_weight * is_correct), F.sum(row_weight))


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count ``n`` for each pair of true and predicted class, along with the group's ``accuracy``."""
    counts = (
        df.filter(F.col(label).isNotNull())
        .groupBy(*by, label, prediction)
        .agg(F.count("*").alias("n"))
    )
    return with_group_aggregates(
        counts, by, accuracy=accuracy(label, prediction, F.col("n"))
    )


def roc_curve(
    df: DataFrame, is_positive: Column, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC curve and its ``auc``, with one point per distinct score, numbered from the highest."""
    points = with_group_aggregates(
        _compute_roc_points(df, is_positive, score, by), by, auc=_auc_aggregate()
    )

    def cumulative_rate(count_col: str) -> Column:
        return F.try_divide(
            F.col(f"{count_col}_before") + F.col(count_col), f"{count_col}_total"
        )

    point_no = (F.col("points_before") + 1).alias("point_no")
    return points.select(
        *by,
        point_no,
        "threshold",
        cumulative_rate("positives").alias("tpr"),
        cumulative_rate("negatives").alias("fpr"),
        "auc",
    )


def roc_auc(
    df: DataFrame, is_positive: Column, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc``, the probability that a positive scores higher than a negative, with ties counting half.

    The result is null unless both classes are present.
    """
    return (
        _compute_roc_points(df, is_positive, score, by)
        .groupBy(*by)
        .agg(_auc_aggregate().alias("auc"))
    )


def cross_entropy(
    df: DataFrame,
    logits: str,
    label: str,
    ignore_index: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute accuracy, mean loss, perplexity and the focal-weighted mean loss from logits.

    Only rows with finite logits and a label that is a valid class index other than ``ignore_index`` are included.
    """
    target, loss = F.col(label), F.col("loss")
    is_valid = (
        is_finite_vector(logits)
        & target.between(0, F.array_size(logits) - 1)
        & ~target.eqNullSafe(ignore_index)
    )
    aggregates = (
        F.count("*").alias("n"),
        accuracy(label, argmax(logits)).alias("accuracy"),
        F.avg(log_sum_exp(logits) - F.get(logits, target)).alias("loss"),
    )
    derived_metrics = {"perplexity": F.exp(loss), "focal": F.expm1(-loss) ** 2 * loss}
    return (
        df.filter(is_valid).groupBy(*by).agg(*aggregates).withColumns(derived_metrics)
    )


def _compute_roc_points(
    df: DataFrame, is_positive: Column, score: str, by: Sequence[str]
) -> DataFrame:
    points = (
        df.filter(is_finite(score) & is_positive.isNotNull())
        .groupBy(*by, F.col(score).alias("threshold"))
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
        .withColumn("points", F.lit(1))
    )
    return with_prefix_sums(
        points, [F.desc("threshold")], ["points", "positives", "negatives"], by
    )


def _auc_aggregate() -> Column:
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("positives_before") + F.col("positives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )
