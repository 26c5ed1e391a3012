"""Bootstrap samples for forests, stored as row blocks with per-tree sample counts to avoid duplicating rows."""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import coalesce_batches, group_indices_by_value, to_matrix
from fitloom.functions.draws import Draws
from fitloom.models.trees.splits import Groups, taken
from fitloom.parcels import Message, deliver, pack, repack, get_num_partitions

MAX_BLOCK_ROWS, VALUES_PER_BLOCK = 2**16, 2**22
TREES_PER_BAG = 16
SAMPLES_PER_CHUNK = 2**20

# Maps each internal node in the top of a tree (its crown) to (feature, threshold, left child node number).
Splits = Mapping[int, tuple[int, float, int]]


class Packed(NamedTuple):
    """Columnar feature storage. Low-cardinality features are losslessly dictionary-encoded to one byte per row."""

    is_coded: np.ndarray
    distinct: np.ndarray
    firsts: np.ndarray
    codes: np.ndarray
    plain: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> "Packed":
        """Encode a matrix of shape ``(n_features, n_rows)``."""
        unique_values = [np.unique(column) for column in columns]
        is_coded = np.array([len(values) <= 256 for values in unique_values])
        dictionaries = [
            values for values, coded in zip(unique_values, is_coded) if coded
        ]
        codes = np.empty((len(dictionaries), columns.shape[1]), np.uint8)
        for column_codes, values, column_idx in zip(
            codes, dictionaries, np.flatnonzero(is_coded)
        ):
            column_codes[:] = values.searchsorted(columns[column_idx])
        offsets = np.cumsum([0, *map(len, dictionaries)])[:-1]
        return cls(
            is_coded,
            np.concatenate([[], *dictionaries]),
            offsets,
            codes,
            columns[~is_coded],
        )

    def take(self, rows: np.ndarray) -> tuple:
        """Return the fields for the given row indices as a plain tuple, for use in a message payload."""
        return (
            self.is_coded,
            self.distinct,
            self.firsts,
            self.codes.take(rows, axis=1),
            self.plain.take(rows, axis=1),
        )

    def lines(self) -> np.ndarray:
        """Decode to a matrix of shape ``(n_features, n_rows)``. This is the inverse of :meth:`of`."""
        columns = np.empty((len(self.is_coded), self.codes.shape[1]))
        columns[self.is_coded] = taken(self.distinct, self.codes + self.firsts[:, None])
        columns[~self.is_coded] = self.plain
        return columns


class Bag(NamedTuple):
    """A block of ``rows``, with the label as the last column, and per-row sample counts for a subset of trees."""

    block: int
    rows: Packed
    keys: pa.Array | None
    weights: dict[int, np.ndarray]

    @classmethod
    def of(cls, content: tuple) -> "Bag":
        """Create a bag from a message payload produced by :func:`build_bags`."""
        block, rows, keys, weights = content
        return cls(block, Packed(*rows), keys, weights)


def rows_per_block(width: int) -> int:
    """Return the block size for rows with ``width`` features."""
    return max(min(MAX_BLOCK_ROWS, VALUES_PER_BLOCK // width), 1)


def iter_block_runs(
    batches: Iterator[pa.RecordBatch], index_col: str, block_rows: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield runs of rows whose ``index_col`` falls in the same block. Input sorted by that column gives longer runs."""
    current_block, run = None, []
    for batch in batches:
        for block, positions in group_indices_by_value(
            batch[index_col].to_numpy() // block_rows
        ):
            if run and block != current_block:
                yield current_block, pa.Table.from_batches(run)
                run = []
            current_block = block
            run.append(batch.take(positions))
    if run:
        yield current_block, pa.Table.from_batches(run)


def picks(
    rows: DataFrame,
    n_rows: int,
    trees: int,
    seed: int,
    block_rows: int,
    address: Callable[[int, int], int],
) -> DataFrame:
    """Draw each tree's bootstrap sample, as messages for ``address(block, tree_no)`` with sort key ``turn`` = -1.

    Each payload holds the ``tree_no`` and the delta-encoded positions of the sampled rows within the block.
    """
    n_blocks = max(math.ceil(n_rows / block_rows), 1)

    def to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Message]:
        for chunk in coalesce_batches(batches, SAMPLES_PER_CHUNK):
            positions = np.sort(
                chunk["id"].to_numpy() // n_rows * (n_blocks * block_rows)
                + chunk["row"].to_numpy()
            )
            for block_positions in np.split(
                positions, Groups(positions // block_rows).starts[1:]
            ):
                tree_no, block = divmod(
                    global_block := int(block_positions[0]) // block_rows, n_blocks
                )
                yield address(block, tree_no), -1, (
                    tree_no,
                    downcast_unsigned(
                        np.diff(block_positions, prepend=global_block * block_rows)
                    ),
                )

    sample_ids_df = rows.sparkSession.range(
        trees * n_rows, numPartitions=get_num_partitions(rows, 4 * trees * n_rows)
    )
    return pack(
        sample_ids_df.withColumn("row", Draws(seed, "id").below("row", max(n_rows, 1))),
        to_messages,
    )


def build_bags(
    rows: DataFrame, n_rows: int, width: int, trees: int, seed: int, keep_keys: bool
) -> DataFrame:
    """Convert rows of ``row_index``, ``key``, ``features`` and ``label`` to messages that each hold a :class:`Bag`."""
    block_rows = rows_per_block(width)
    bags_per_block = _bags_per_block(trees)

    def replicate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Message]:
        for block, table in iter_block_runs(batches, "row_index", block_rows):
            yield from (
                (block * bags_per_block + bag_idx, 0, table)
                for bag_idx in range(bags_per_block)
            )

    def assemble_bag(address: int, contents: Iterator) -> list[Message]:
        block = address // bags_per_block
        tables = []
        weights = {}
        block_size = min(block_rows, n_rows - block * block_rows)
        for content in contents:
            if isinstance(content, pa.Table):
                tables.append(content)
            else:
                tree_no, deltas = content
                weights[tree_no] = weights.get(tree_no, 0) + np.bincount(
                    deltas.cumsum(dtype=np.intp), minlength=block_size
                )
        block_table = pa.concat_tables(tables).sort_by("row_index")
        packed = Packed.of(
            np.vstack(
                [
                    to_matrix(block_table["features"]).T.copy(),
                    block_table["label"].to_numpy(),
                ]
            )
        )
        keys = block_table["key"].combine_chunks() if keep_keys else None
        sample_counts = {
            tree_no: downcast_unsigned(counts) for tree_no, counts in weights.items()
        }
        return [(address, 0, (block, tuple(packed), keys, sample_counts))]

    samples_df = picks(
        rows,
        n_rows,
        trees,
        seed,
        block_rows,
        lambda block, tree_no: block * bags_per_block + tree_no % bags_per_block,
    )
    replicas_df = pack(
        rows.select("row_index", "features", "label", *["key"] * keep_keys),
        replicate_blocks,
    )
    return repack(
        deliver(
            replicas_df.union(samples_df),
            get_num_partitions(rows, trees * n_rows * width),
        ),
        assemble_bag,
    )


def coalesce_bags(bags_df: DataFrame, trees: int) -> DataFrame:
    """Repartition bags across just enough addresses to use every core. Bags at one address cover the same trees."""
    bags_per_block = _bags_per_block(trees)
    n_partitions = bags_per_block * math.ceil(
        bags_df.sparkSession.sparkContext.defaultParallelism / bags_per_block
    )
    return deliver(
        bags_df.withColumns(
            {"address": F.col("address") % n_partitions, "turn": F.col("address")}
        ),
        n_partitions,
    )


def route_rows(
    splits: Splits, columns: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route rows through ``splits`` from the root, yielding each unsplit node they reach and its row indices."""
    stack = [(0, rows)]
    while stack:
        node_no, rows = stack.pop()
        if len(rows) and node_no in splits:
            feature, threshold, left_no = splits[node_no]
            goes_right = taken(columns[feature], rows) > threshold
            stack += [
                (left_no, rows.compress(~goes_right)),
                (left_no + 1, rows.compress(goes_right)),
            ]
        elif len(rows):
            yield node_no, rows


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _bags_per_block(trees: int) -> int:
    return max(math.ceil(trees / TREES_PER_BAG), 1)
