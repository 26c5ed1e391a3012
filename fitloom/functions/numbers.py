"""Arithmetic that tolerates nulls, NaNs and zero divisors under ANSI mode."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

TIE_DECIMALS = 9


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite. Plain comparisons allow Parquet predicate pushdown."""
    value = as_column(column)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_default(column: ColumnOrName, default: float | None = None) -> Column:
    """Return the value as a double, or ``default`` if it is not finite."""
    return F.when(is_finite(column), as_column(column).cast("double")).otherwise(
        default
    )


def clip(
    column: ColumnOrName,
    low: float | Column | None = None,
    high: float | Column | None = None,
) -> Column:
    """Clamp to a lower bound, an upper bound or both. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = clipped = as_column(column)
    if high is not None:
        clipped = F.when(value > high, high).otherwise(clipped)
    if low is not None:
        clipped = F.when(value < low, low).otherwise(clipped)
    return clipped


def safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    """Return the quotient, or ``default`` if it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers exactly, rounding towards negative infinity. The denominator must be positive."""
    return truncating_div(numerator - F.pmod(numerator, denominator), denominator)


def truncating_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers exactly, rounding towards zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def floor_fraction(count: ColumnOrName, fraction: float) -> Column:
    """Compute ``floor(count * fraction)`` in decimal arithmetic, so that 0.29 of 100 is 29."""
    return F.floor(as_column(count) * F.lit(Decimal(str(fraction)))).cast("long")


def sigmoid(column: ColumnOrName) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-as_column(column)))


def softplus(column: ColumnOrName) -> Column:
    """Compute ``ln(1 + exp(x))`` without overflow."""
    value = as_column(column)
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def round_for_ranking(column: ColumnOrName) -> Column:
    """Round a score before ranking, so that floating-point summation order cannot break ties."""
    return F.round(column, TIE_DECIMALS)
