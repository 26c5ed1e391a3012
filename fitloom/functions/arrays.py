"""Array expressions."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from fitloom.functions.numbers import ColumnOrName, as_column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Without this binding, an expression used inside an array lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]


def let_many(body: Callable[[Column], Column], **values: Column) -> Column:
    """Like :func:`let`, but bind several values and pass them to ``body`` as the fields of a struct."""
    return let(F.struct(*(value.alias(name) for name, value in values.items())), body)


def constant_array(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal of any length, avoiding the several JVM calls per element that ``lit`` makes."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def is_finite_vector(column: ColumnOrName, dim: int | Column | None = None) -> Column:
    """Check that an array is non-empty, contains only finite numbers and has length ``dim``, if given."""
    vector = as_column(column)
    # NaN sorts above infinity, and array_contains returns null if there is no match and an element is null.
    is_valid = (F.array_max(vector) < math.inf) & ~F.array_contains(
        vector, F.lit(-math.inf).cast("float")
    )
    if dim is not None:
        is_valid = (F.array_size(vector) == dim) & is_valid
    return F.coalesce(is_valid, F.lit(False))


def is_finite_nonzero_vector(column: ColumnOrName, dim: int | None = None) -> Column:
    """Check that a vector is finite and not all zeros, so its cosine similarity is defined."""
    return is_finite_vector(column, dim) & (
        (F.array_min(column) != 0) | (F.array_max(column) != 0)
    )


def empty_if_null(column: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(column, F.array())


def indices(length: Column) -> Column:
    """Return the array ``0 .. length - 1``, or an empty array unless ``length`` is positive."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array())


def array_sum(
    column: ColumnOrName, func: Callable[[Column], Column] = as_column
) -> Column:
    """Sum ``func(element)`` over an array in double precision."""
    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + func(x))


def array_mean(
    column: ColumnOrName, func: Callable[[Column], Column] = as_column
) -> Column:
    """Return the mean of ``func(element)``, or null for an empty array."""
    return F.try_divide(array_sum(column, func), F.array_size(column))


def dot(column: ColumnOrName, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array with constant weights, using plain arithmetic so Spark codegen applies."""
    terms = [as_column(column)[i] * float(weight) for i, weight in enumerate(weights)]
    while len(terms) > 1:
        terms = [a + b for a, b in zip(terms[::2], terms[1::2])] + terms[
            len(terms) // 2 * 2 :
        ]
    return terms[0] if terms else F.lit(0.0)


def argmax(column: ColumnOrName) -> Column:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return (F.array_position(column, F.array_max(column)) - 1).cast("int")


def pad_array(column: ColumnOrName, length: int | Column, pad_value: Column) -> Column:
    """Right-pad an array with ``pad_value`` to ``length`` elements. Longer arrays are unchanged."""
    return F.concat(
        column,
        F.array_repeat(pad_value, (F.lit(length) - F.array_size(column)).cast("int")),
    )


def take_until(column: ColumnOrName, sentinel: int | str) -> Column:
    """Return the elements before the first ``sentinel``, or the whole array if there is none."""
    position = F.array_position(column, sentinel).cast("int")
    return F.when(position > 0, F.slice(column, 1, position - 1)).otherwise(
        as_column(column)
    )


def collect_in_order(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate the non-null values of a group into an array sorted by ``order_by``.

    Use it only when the group is logically a single record, such as the tokens of one text.
    """
    sort_keys = (as_column(key).alias(f"key{i}") for i, key in enumerate(order_by))
    entry = F.when(
        as_column(value).isNotNull(),
        F.struct(*sort_keys, as_column(value).alias("value")),
    )
    return F.sort_array(F.collect_list(entry))["value"]
