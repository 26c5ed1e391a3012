"""Shuffle large volumes of small numbers as packed arrays: one row per bucket is far cheaper than one per value."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fitloom.llm.text_arrays import to_binary_array, run_bounds, string_buffers
from fitloom.session import get_shuffle_partitions

ITEMS_PER_BUCKET = 1_500_000
MIN_BUCKETS = 64


def compute_num_buckets(df: DataFrame, n_items: int) -> int:
    """Return a bucket count high enough to use every task and, assuming no skew, to fit each bucket in memory."""
    return max(
        MIN_BUCKETS, get_shuffle_partitions(df), math.ceil(n_items / ITEMS_PER_BUCKET)
    )


def scatter_to_buckets(bucket_ids: np.ndarray, *columns: np.ndarray) -> list:
    """Return the distinct bucket ids and, for each column, a binary array of its values packed per bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = run_bounds(bucket_ids[order])
    return [
        bucket_ids[order[offsets[:-1]]].astype(np.int32),
        *(to_binary_array(column[order], offsets) for column in columns),
    ]


def gather_from_buckets(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column produced by :func:`scatter_to_buckets` into its values and the value count of each row."""
    data, offsets = string_buffers(column.combine_chunks().cast(pa.binary()))
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def group_by_partition_id(df: DataFrame, id_col: str) -> GroupedData:
    """Group by an integer column, assigning its values to partitions round-robin because each group is expensive."""
    return df.repartitionById(get_shuffle_partitions(df), F.col(id_col)).groupBy(id_col)


def map_groups(
    df: DataFrame, id_col: str, func: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each group from :func:`group_by_partition_id`. It must return the output columns."""
    return group_by_partition_id(df, id_col).applyInArrow(
        lambda table: build_arrow_table(func(table), schema), schema
    )


def build_arrow_table(columns: list, schema: str) -> pa.Table:
    """Build an Arrow table, taking the column names from a DDL schema of flat or list types."""
    return pa.table(columns, names=[field.split()[0] for field in schema.split(",")])
