"""Cached NumPy blocks for iterative numerical passes over a DataFrame.

Training scans the same rows tens of times with updated weights. The rows are therefore packed once into NumPy blocks
and cached as an RDD, so each pass is a single job of matrix products with no query planning or code generation. The
RDD keeps its lineage, so blocks lost to an executor failure are recomputed.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import itemgetter
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from fitloom.arrow import map_batches, to_matrix

# Partial sums are tree-reduced. Each merge takes at most this many partial sums, and roughly this many values.
MAX_SUMS_PER_MERGE = 64
MAX_VALUES_PER_MERGE = 2**25
# A fit takes hundreds of passes, so partial sums with more values than this in total are merged on the executors first.
MAX_VALUES_TO_DRIVER = 2**16

Sums = Sequence[np.ndarray | float]


class CachedBlocks:
    """Context manager that packs each batch of a DataFrame with ``pack_fn`` and caches the resulting blocks."""

    def __init__(self, df: DataFrame, pack_fn: Callable[[pa.RecordBatch], Any]):
        self._blocks = pack_batches(df, pack_fn)

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def sum(
        self, partial_sum_fn: Callable[[Any], Sums], n_values: int = 1
    ) -> Sums | None:
        """Return the element-wise sum of ``partial_sum_fn`` over all blocks, or ``None`` if there are no rows.

        For large partial sums, set ``n_values`` to the number of values in each.
        """
        return tree_sum(self._blocks.map(partial_sum_fn), n_values)


def sum_batches(
    df: DataFrame, partial_sum_fn: Callable[[pa.RecordBatch], Sums]
) -> Sums | None:
    """Sum over batches like :meth:`CachedBlocks.sum`, in a single pass without caching."""
    return tree_sum(pack_batches(df, partial_sum_fn))


def pack_features(column: pa.ListArray) -> np.ndarray | tuple:
    """Convert numeric arrays to a dense matrix, or ``(index, value)`` arrays to sparse COO format sorted by index."""
    if not pa.types.is_struct(column.type.value_type):
        return to_matrix(column)
    col_indices, values = (field.to_numpy() for field in column.flatten().flatten())
    order = np.argsort(col_indices, kind="stable")
    row_indices = pc.list_parent_indices(column).to_numpy().astype(np.int32)
    return len(column), row_indices[order], col_indices[order], values[order]


def select_rows(packed: np.ndarray | tuple, row_mask: np.ndarray) -> np.ndarray | tuple:
    """Filter packed features to the rows selected by a boolean mask."""
    if isinstance(packed, np.ndarray):
        return packed[row_mask]
    _, row_indices, col_indices, values = packed
    entry_mask = row_mask[row_indices]
    return (
        int(row_mask.sum()),
        (np.cumsum(row_mask) - 1)[row_indices[entry_mask]],
        col_indices[entry_mask],
        values[entry_mask],
    )


class DesignMatrix:
    """Matrix products over the first ``width`` columns of dense or sparse packed features."""

    def __init__(self, packed: np.ndarray | tuple, width: int):
        self._width = width
        self._dense = packed[:, :width] if isinstance(packed, np.ndarray) else None
        if self._dense is None:
            self._n_rows, row_indices, col_indices, values = packed
            end = np.searchsorted(col_indices, width)
            self._rows = row_indices[:end].astype(np.intp)
            self._columns = col_indices[:end].astype(np.intp)
            self._values = values[:end]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights @ X.T``, mapping weights of shape (outputs, width) to scores of shape (outputs, rows)."""
        if self._dense is not None:
            return weights @ self._dense.T
        return _sparse_matmul(
            weights, self._columns, self._values, self._rows, self._n_rows
        )

    def transposed_times(self, residuals: np.ndarray, power: int = 1) -> np.ndarray:
        """Compute ``residuals @ X**power``, mapping shape (outputs, rows) to shape (outputs, width)."""
        if self._dense is not None:
            return residuals @ self._dense**power
        return _sparse_matmul(
            residuals, self._rows, self._values**power, self._columns, self._width
        )


def _sparse_matmul(
    dense: np.ndarray,
    source_indices: np.ndarray,
    values: np.ndarray,
    target_indices: np.ndarray,
    size: int,
) -> np.ndarray:
    return np.array(
        [
            np.bincount(target_indices, row.take(source_indices) * values, size)
            for row in dense
        ],
        float,
    )


def pack_batches(df: DataFrame, pack_fn: Callable[[pa.RecordBatch], Any]) -> RDD:
    """Apply ``pack_fn`` to each Arrow batch and return the results as an RDD."""
    blocks = map_batches(
        df, lambda batch: [[pickle.dumps(pack_fn(batch))]], "block binary"
    )
    return blocks.rdd.map(lambda row: pickle.loads(row.block))


def add_sums(total: Sums | None, part: Sums | None) -> Sums | None:
    """Add two partial sums element-wise, treating ``None`` as the identity."""
    if total is None or part is None:
        return part if total is None else total
    return [a + b for a, b in zip(total, part, strict=True)]


def tree_sum(partial_sums: RDD, n_values: int = 1) -> Sums | None:
    """Tree-reduce partial sums of about ``n_values`` values each to their total."""
    fan_in = max(2, min(MAX_SUMS_PER_MERGE, MAX_VALUES_PER_MERGE // n_values))
    sums = partial_sums.mapPartitionsWithIndex(
        lambda number, partition: [(number, reduce(add_sums, partition, None))]
    )
    while sums.getNumPartitions() > max(
        1, min(fan_in, MAX_VALUES_TO_DRIVER // n_values)
    ):
        sums = sums.partitionBy(
            math.ceil(sums.getNumPartitions() / fan_in)
        ).mapPartitionsWithIndex(_merged)
    return reduce(add_sums, sums.values().collect(), None)


def _merged(
    number: int, sums: Iterator[tuple[int, Sums | None]]
) -> list[tuple[int, Sums | None]]:
    """Merge partial sums in source partition order, so that floating-point rounding is deterministic."""
    return [
        (
            number,
            reduce(
                add_sums, (part for _, part in sorted(sums, key=itemgetter(0))), None
            ),
        )
    ]
