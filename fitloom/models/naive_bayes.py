"""Gaussian naive Bayes on sparse features, without materializing the zero entries."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.models.logistic import Classes
from fitloom.operators.joins import lookup_join, with_group_aggregates
from fitloom.persistence import Saveable


@dataclass(frozen=True)
class GaussianNaiveBayes(Saveable):
    """Stores class ``means`` and ``variances`` per feature, and the joint log-likelihood of an all-zero row per class."""

    classes: Classes
    feature: str
    value: str
    statistics: DataFrame
    zero_scores: list[float | None]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        entries: DataFrame,
        label: str,
        feature: str,
        value: str,
        smoothing: float = 1e-9,
    ) -> "GaussianNaiveBayes":
        """Fit on labelled ``rows`` and their non-zero feature ``entries``, which must also have the label column.

        ``smoothing`` times the largest variance of any feature is added to all variances.
        """
        classes = Classes.of(rows, label)
        class_counts = dict(rows.groupBy(label).count().collect())
        n_rows = sum(class_counts[name] for name in classes.labels)

        def compute_moments(condition: Column, n: int) -> tuple[Column, Column]:
            values = F.when(condition, F.col(value).cast("double"))
            nonzero_rate = F.count(values) / n
            mean = F.zeroifnull(F.avg(values))
            return nonzero_rate * mean, nonzero_rate * (
                F.zeroifnull(F.var_pop(values)) + (1 - nonzero_rate) * mean * mean
            )

        class_moments = [
            compute_moments(F.col(label) == name, class_counts[name])
            for name in classes.labels
        ]
        raw_stats = entries.groupBy(feature).agg(
            F.array(*(mean for mean, _ in class_moments))
            .cast("array<double>")
            .alias("means"),
            F.array(*(variance for _, variance in class_moments))
            .cast("array<double>")
            .alias("variances"),
            compute_moments(F.col(label).isNotNull(), max(n_rows, 1))[1].alias(
                "overall"
            ),
        )
        stats_with_floor = with_group_aggregates(
            raw_stats, floor=F.nullifzero(smoothing * F.max("overall"))
        )
        variances = F.transform("variances", lambda variance: variance + F.col("floor"))
        statistics = stats_with_floor.select(
            feature, "means", variances.alias("variances")
        )

        def compute_zero_score(index: int, name: object) -> Column:
            mean = F.col("means")[index]
            variance = F.col("variances")[index]
            return (
                math.log(class_counts[name] / n_rows)
                - F.sum(F.log(math.tau * variance) + mean * mean / variance) / 2
            )

        score_exprs = [
            compute_zero_score(index, name) for index, name in enumerate(classes.labels)
        ]
        zero_scores = list(statistics.agg(*score_exprs).first()) if score_exprs else []
        return cls(classes, feature, value, statistics, zero_scores)

    def transform(self, rows: DataFrame, entries: DataFrame, key: str) -> DataFrame:
        """Add ``scores``, the joint log-likelihood of each class. The scores are null if all features are constant."""
        x = F.col(self.value).cast("double")

        def compute_score_delta(index: int) -> Column:
            return F.sum(
                x * (F.col("means")[index] - x / 2) / F.col("variances")[index]
            )

        deltas = lookup_join(entries, self.statistics, self.feature).groupBy(key)
        deltas = deltas.agg(
            F.array(*map(compute_score_delta, range(len(self.zero_scores)))).alias(
                "scores"
            )
        )
        scores = (
            F.zeroifnull(F.col("scores")[i]) + F.lit(baseline)
            for i, baseline in enumerate(self.zero_scores)
        )
        return rows.join(deltas, key, "left").withColumn(
            "scores", F.array(*scores).cast("array<double>")
        )
