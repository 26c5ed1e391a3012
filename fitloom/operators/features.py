"""Tabular feature transformers. Each learns from training data with ``fit`` and is applied with ``transform``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import indices
from fitloom.functions.numbers import finite_or_default
from fitloom.operators.aggregates import exact_medians
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_row_index


def assemble_features(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into one array of doubles."""
    return F.array(*(F.col(name).cast("double") for name in columns))


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values with one fill value per column."""

    fills: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, strategies: Mapping[str, str | float]) -> "Imputer":
        """Compute each column's fill value from its strategy: ``median`` (exact), ``mean`` or a constant."""
        unknown = {how for how in strategies.values() if isinstance(how, str)} - {
            "median",
            "mean",
        }
        if unknown:
            raise ValueError(f"Unknown fill strategies {sorted(unknown)}.")
        fills = dict(strategies) | exact_medians(
            train, [c for c, how in strategies.items() if how == "median"]
        )
        means = [
            F.avg(finite_or_default(column)).alias(column)
            for column, how in strategies.items()
            if how == "mean"
        ]
        return cls(fills | (train.agg(*means).first().asDict() if means else {}))

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill null and non-finite values."""
        return df.withColumns(
            {
                column: finite_or_default(column, fill)
                for column, fill in self.fills.items()
            }
        )

    def replace(self, df: DataFrame, **conditions: Column) -> DataFrame:
        """Replace each named column's values with its fill value where its condition is true."""
        return df.withColumns(
            {
                name: F.when(condition, self.fills[name]).otherwise(F.col(name))
                for name, condition in conditions.items()
            }
        )


@dataclass(frozen=True)
class MinMax:
    """Min-max scaler that stores the minimum and maximum finite training value of each column."""

    ranges: dict[str, list[float | None]]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "MinMax":
        """Compute all column ranges in one pass."""
        return cls(train.agg(cls.summary(columns)).first()[0].asDict())

    @staticmethod
    def summary(columns: Sequence[str], condition: Column | bool = True) -> Column:
        """Return an aggregate struct of the column ranges over the rows that match ``condition``.

        Use it to compute the ranges in the same pass as other statistics.
        """
        values = {
            name: F.when(F.lit(condition), finite_or_default(name)) for name in columns
        }
        return F.struct(
            *(
                F.array(F.min(value), F.max(value)).alias(name)
                for name, value in values.items()
            )
        )

    def scaled(self, column: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Scale the training range to ``low .. high``, unclipped. Missing values and zero-width ranges give ``low``."""
        data_min, data_max = self.ranges[column]
        if data_min == data_max:
            return F.lit(float(low))
        return (finite_or_default(column, data_min) - data_min) / (
            data_max - data_min
        ) * (high - low) + low

    def vector(self) -> Column:
        """Return all columns scaled to 0..1 as one array, in the order they were fitted."""
        return F.array(*map(self.scaled, self.ranges))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled`` for every fitted column."""
        return df.withColumns(
            {f"{column}_scaled": self.scaled(column) for column in self.ranges}
        )


@dataclass(frozen=True)
class RareFlagPruner:
    """Keeps the flags that are frequent in training, out of a fixed vocabulary such as that of ``keyword_flags``."""

    column: str
    kept: list[str]

    @classmethod
    def fit(
        cls, train: DataFrame, column: str, min_share: float = 0.1
    ) -> "RareFlagPruner":
        """Keep the flags set in at least ``min_share`` of the rows."""
        # Append a null sentinel to every array to get the row count in the same pass.
        flags = F.explode(
            F.concat(
                F.coalesce(F.array_compact(column), F.array()), F.array(F.lit(None))
            )
        )
        counts = dict(
            train.select(flags.alias("flag")).groupBy("flag").count().collect()
        )
        return cls.from_counts(column, counts.pop(None, 0), counts, min_share)

    @classmethod
    def from_counts(
        cls, column: str, rows: int, counts: Mapping[str, int], min_share: float = 0.1
    ) -> "RareFlagPruner":
        """Like :meth:`fit`, but from a precomputed total row count and per-flag row counts."""
        return cls(
            column,
            sorted(
                flag
                for flag, count in counts.items()
                if count and count / rows >= min_share
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Remove the rare flags from each row's array."""
        return df.withColumn(
            self.column, F.filter(self.column, lambda flag: flag.isin(self.kept))
        )

    def indicators(self) -> Column:
        """Return the retained flags as a multi-hot array."""
        return F.array(
            *(F.array_contains(self.column, flag) for flag in self.kept)
        ).cast("array<double>")


@dataclass(frozen=True)
class CategoryEncoder:
    """Maps categories to a zero-based ``category_id`` with a lookup table, which can also be passed in directly."""

    column: str
    categories: DataFrame

    @classmethod
    def fit(
        cls, train: DataFrame, column: str, first_seen_by: str | None = None
    ) -> "CategoryEncoder":
        """Assign ids to the distinct non-null values in sorted order, or ordered by their minimum ``first_seen_by``."""
        seen = (
            train.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.min(first_seen_by or column).alias("_at"))
        )
        indexed_df = with_row_index(seen, ["_at", column])
        return cls(
            column,
            indexed_df.select(
                column, F.col("row_index").cast("int").alias("category_id")
            ),
        )

    def transform(self, df: DataFrame, output_col: str | None = None) -> DataFrame:
        """Add the category id, named ``<column>_id`` by default. Null and unseen values get a null id."""
        lookup_df = self.categories.withColumnRenamed(
            "category_id", output_col or f"{self.column}_id"
        )
        return lookup_join(df, lookup_df, self.column, "left")

    def one_hot(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the category as a one-hot array. Null and unseen values get all zeros."""
        positions = indices(F.lit(self.categories.count()))
        vector = F.transform(
            positions,
            lambda position: position.eqNullSafe(F.col(output_col)).cast("int"),
        )
        return self.transform(df, output_col).withColumn(output_col, vector)
