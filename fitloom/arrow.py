"""Conversions between Spark's Arrow batches and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# NumPy processing uses several times the input size in memory, so larger batches are processed in slices.
MAX_BATCH_BYTES = 8 * 2**20
# Sending a batch to Python creates about five off-heap copies, which dominates memory use at Spark's 64 MB default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "6m"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size so wide rows reach Python in small batches, unless the session already sets it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most roughly ``MAX_BATCH_BYTES``."""
    for batch in batches:
        step = max(
            1, batch.num_rows * MAX_BATCH_BYTES // max(batch.nbytes, MAX_BATCH_BYTES)
        )
        yield from (
            batch.slice(start, step) for start in range(0, batch.num_rows, step)
        )


def chunk_by_size(
    items: Iterable, size_fn: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        if (chunk_size := chunk_size + size_fn(item)) >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of about ``n_rows`` rows."""
    return (
        pa.Table.from_batches(chunk).combine_chunks()
        for chunk in chunk_by_size(filter(len, batches), len, n_rows)
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(value, indices)`` for each distinct value of a non-empty integer array, in ascending order."""
    shifted = values - values.min()
    order = np.argsort(shifted.astype(np.min_scalar_type(shifted.max())), kind="stable")
    return (
        (int(values[idx[0]]), idx)
        for idx in np.split(order, np.flatnonzero(np.diff(values[order])) + 1)
    )


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count or len(column.value_lengths().unique()) != 1:
        raise ValueError(
            "Vectors must be present and equally long; filter them with is_finite_vector."
        )
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype)
        .reshape(len(column), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of :func:`to_matrix`."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty batch. It must return the output columns in ``schema`` order."""
    return _map_batches(df, func, StructType.fromDDL(schema))


def add_batch_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that ``func`` computes from each batch, and remove the input columns listed in ``drop``."""
    passthrough_fields = [
        field for field in df.schema.toNullable() if field.name not in drop
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    return _map_batches(
        df,
        lambda batch: [*(batch[name] for name in passthrough_names), *func(batch)],
        StructType(passthrough_fields + StructType.fromDDL(schema).fields),
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of rows, such as model parameters, bypassing Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(func(batch)), schema=arrow_schema)
            for batch in split_batches(batches)
        )

    return df.mapInArrow(map_partition, schema)
