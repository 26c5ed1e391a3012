"""Row numbers and running aggregates for groups of any size.

A SQL window sorts each group in a single task. This module instead range-partitions the rows into sorted partitions
(slices), so a large group spans many tasks. Each slice is aggregated per group, a window runs over those partial
aggregates only, and the result is joined back as the carry from preceding slices. The slices are checkpointed because
range boundaries are sampled and must be identical on both sides of that join.

``order`` must be a total order within each group for results to be deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.functions.numbers import ColumnOrName, floor_div, floor_fraction
from fitloom.operators.joins import lookup_join
from fitloom.session import get_shuffle_partitions
from fitloom.storage import materialize

_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"
_CARRY = "_carry"


@dataclass(frozen=True)
class Ordered:
    """A DataFrame that is range-partitioned and sorted once, then reused for any number of running aggregates."""

    _rows: DataFrame
    _grouped: bool
    _ready_for_windows: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
    ) -> "Ordered":
        """Sort ``df`` by ``order`` within each group."""
        sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
        helper_cols = {
            _GROUP: F.struct(*by) if by else F.lit(0),
            _SLICE: F.spark_partition_id(),
            _POSITION: F.monotonically_increasing_id(),
        }
        return cls(materialize(sorted_df.withColumns(helper_cols)), bool(by))

    def row_index(self, name: str = "row_index", size: str | None = None) -> "Ordered":
        """Number the rows of each group from 0 without gaps. ``size`` names a column for the group's row count."""
        if self._grouped:
            return self._summed([(F.lit(1), name, size)])
        # With a single group, positions within a slice are already consecutive, so no further shuffle is needed.
        slice_stats = self._per_slice(
            F.count("*").alias("rows"), F.min(_POSITION).alias("first")
        )
        offset = F.zeroifnull(F.sum("rows").over(_preceding_slices_window())) - F.col(
            "first"
        )
        size_cols = (
            [F.sum("rows").over(Window.partitionBy(_GROUP)).alias(size)] if size else []
        )
        joined = lookup_join(
            self._rows,
            slice_stats.select(_SLICE, offset.alias(name), *size_cols),
            _SLICE,
            small=True,
        )
        return replace(
            self, _rows=joined.withColumn(name, F.col(_POSITION) + F.col(name))
        )

    def prefix_sums(self, *columns: str) -> "Ordered":
        """For each column, add ``<column>_before``, its sum over the group's preceding rows, and ``<column>_total``.

        Empty sums are 0.
        """
        return self._summed(
            [
                (F.col(column), f"{column}_before", f"{column}_total")
                for column in columns
            ]
        )

    def previous(self, **values: Column) -> "Ordered":
        """For each named expression, add a column with its last non-null value among the group's preceding rows."""
        last_values = (
            F.max_by(v, F.when(v.isNotNull(), F.col(_POSITION))).alias(name)
            for name, v in values.items()
        )
        carry_exprs = {
            name: F.last(name, ignorenulls=True).over(_preceding_slices_window())
            for name in values
        }
        local_exprs = {
            name: F.last(value, ignorenulls=True).over(_preceding_rows_window())
            for name, value in values.items()
        }
        return self._combined(
            self._per_slice(*last_values), carry_exprs, local_exprs, F.coalesce
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal helper columns."""
        return self._rows.drop(_GROUP, _SLICE, _POSITION)

    def _summed(self, terms: Sequence[tuple[Column, str, str | None]]) -> "Ordered":
        carry_exprs, local_exprs = {}, {}
        for value, prefix_col, total_col in terms:
            carry_exprs[prefix_col], local_exprs[prefix_col] = F.sum(prefix_col).over(
                _preceding_slices_window()
            ), F.sum(value).over(_preceding_rows_window())
            if total_col:
                carry_exprs[total_col] = F.sum(prefix_col).over(
                    Window.partitionBy(_GROUP)
                ) - F.zeroifnull(prefix_col)
                local_exprs[total_col] = F.sum(value).over(
                    Window.partitionBy(_GROUP, _SLICE)
                )
        slice_stats = self._per_slice(
            *(F.sum(value).alias(prefix_col) for value, prefix_col, _ in terms)
        )
        return self._combined(
            slice_stats,
            carry_exprs,
            local_exprs,
            lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
        )

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self._rows.groupBy(_GROUP, _SLICE).agg(*aggregates)

    def _combined(
        self,
        slice_stats: DataFrame,
        carry_exprs: Mapping[str, Column],
        local_exprs: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Ordered":
        """Combine window results within each slice (``local_exprs``) with those of other slices (``carry_exprs``)."""
        # Only a slice's first and last groups can span multiple slices, so the carry has at most two rows per slice.
        spans_slices = F.count("*").over(Window.partitionBy(_GROUP)) > 1
        carry_struct = F.struct(
            *(value.alias(name) for name, value in carry_exprs.items())
        )
        carry_df = slice_stats.select(
            _GROUP, _SLICE, F.when(spans_slices, carry_struct).alias(_CARRY)
        ).dropna(subset=_CARRY)
        df = self._rows
        if not self._ready_for_windows:
            df = df.repartitionById(get_shuffle_partitions(df), F.col(_SLICE))
        joined = lookup_join(
            df.withColumns(dict(local_exprs)),
            carry_df,
            [_GROUP, _SLICE],
            "left",
            small=True,
        )
        combined = joined.withColumns(
            {name: combine(F.col(name), F.col(_CARRY)[name]) for name in local_exprs}
        )
        return Ordered(combined.drop(_CARRY), self._grouped, True)


def with_row_index(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "row_index",
    size: str | None = None,
) -> DataFrame:
    """Shorthand for :meth:`Ordered.row_index`. Ordering by descending score gives an ordinal rank."""
    return Ordered.of(df, order, by).row_index(name, size).rows()


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Shorthand for :meth:`Ordered.prefix_sums`."""
    return Ordered.of(df, order, by).prefix_sums(*columns).rows()


def running_mean(
    df: DataFrame, order: Sequence[ColumnOrName], value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no`` and the ``running_mean`` of a non-null column up to and including the current row."""
    with_sums = with_prefix_sums(
        df.withColumn("_one", F.lit(1)), order, ["_one", value_col], by
    )
    row_no = F.col("_one_before") + 1
    mean = (F.col(f"{value_col}_before") + F.col(value_col)) / row_no
    return with_sums.select(
        *df.columns, row_no.alias("row_no"), mean.alias("running_mean")
    )


def block_mean(
    row_no_col: str, value_col: str, size: int, by: Sequence[str] = ()
) -> Column:
    """Return the mean of each full block of ``size`` consecutive rows on the block's last row, and null elsewhere."""
    block_window = Window.partitionBy(*by, floor_div(F.col(row_no_col) - 1, size))
    return F.when(F.col(row_no_col) % size == 0, F.avg(value_col).over(block_window))


def is_in_leading_fraction(df: DataFrame, key: str, fraction: float) -> Column:
    """Return a predicate that matches the first ``floor(n * fraction)`` rows when ordered by a unique key.

    Only the key column is sorted to find the cutoff, so splitting on the predicate shuffles no other columns.
    """
    indexed_keys = with_row_index(df.select(key), [key], size="n")
    cutoff = (
        indexed_keys.filter(F.col("row_index") == floor_fraction("n", fraction))
        .agg(F.min(key))
        .first()[0]
    )
    return F.lit(True) if cutoff is None else F.col(key) < cutoff


def trim_ends(
    df: DataFrame, order: Sequence[ColumnOrName], fraction: float
) -> DataFrame:
    """Drop ``floor(n * fraction)`` rows from each end. The remaining rows keep their ``row_index`` from before the trim."""
    n_trimmed = floor_fraction("_n", fraction)
    is_in_range = (F.col("row_index") >= n_trimmed) & (
        F.col("row_index") < F.col("_n") - n_trimmed
    )
    return with_row_index(df, order, size="_n").filter(is_in_range).drop("_n")


def zip_by_position(
    left: DataFrame,
    left_order: Sequence[ColumnOrName],
    right: DataFrame,
    right_order: Sequence[ColumnOrName],
) -> DataFrame:
    """Left join two DataFrames on ``row_index``. Unmatched left rows get nulls in the right-hand columns."""
    return with_row_index(left, left_order).join(
        with_row_index(right, right_order), "row_index", "left"
    )


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_rows_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP, _SLICE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
