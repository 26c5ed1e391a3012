"""Filters, unions and rankings."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from fitloom.functions.numbers import ColumnOrName, round_for_ranking

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}


def passes(df: DataFrame, rules: Sequence[tuple[str, str, Any]]) -> Column:
    """Build a predicate that is true for rows of ``df`` that satisfy every ``(column, comparison, value)`` rule.

    Missing values (null or NaN) are unequal to every value: they pass ``!=`` and fail all other comparisons.
    """
    predicate = F.lit(True)
    for name, comparison, value in rules:
        column = F.col(name)
        if isinstance(df.schema[name].dataType, FractionalType):
            column = F.when(~F.isnan(column), column)
        predicate &= (
            ~column.eqNullSafe(value)
            if comparison == "!="
            else _COMPARISONS[comparison](column, value)
        )
    return predicate


def filter_rows(df: DataFrame, rules: Sequence[tuple[str, str, Any]]) -> DataFrame:
    """Return the rows that satisfy every rule, as evaluated by :func:`passes`."""
    return df.filter(passes(df, rules))


def union_tagged(dfs: Mapping[Any, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by name, adding a leading column that identifies the source of each row."""
    tagged_dfs = (
        df.select(F.lit(source).alias(tag_col), "*") for source, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows with their 1-based rank in ``place``. Each task emits at most ``k`` rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_and_bottom_n(
    df: DataFrame,
    score_col: str,
    tiebreaker: str,
    n: int = 20,
    sides: tuple[str, str] = ("lowest", "highest"),
) -> DataFrame:
    """Return the ``n`` lowest-scoring and ``n`` highest-scoring rows, identified by ``side`` and ``place``."""
    scored_df = df.filter(F.col(score_col).isNotNull())
    ranked_dfs = (
        top_k(scored_df, [direction(score_col), tiebreaker], n)
        for direction in (F.asc, F.desc)
    )
    return union_tagged(dict(zip(sides, ranked_dfs)), "side")


def is_best(score: ColumnOrName, by: Sequence[str], tiebreaker: str) -> Column:
    """Flag the highest-scoring row in each group. Intended for small groups; the smallest ``tiebreaker`` wins ties."""
    return (
        F.row_number().over(
            Window.partitionBy(*by).orderBy(round_for_ranking(score).desc(), tiebreaker)
        )
        == 1
    )
