"""Histogram-based split finding for nodes that are too large for a single task.

Each level takes one pass over the materialized bags and shuffles only histograms. The numbers of large nodes and of
blocks both grow with the row count, so each task pre-aggregates a node's histograms across its blocks before the
shuffle. The driver holds the splits: per tree, about one for every task's worth of rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.arrow import create_local_df, chunk_by_size, to_matrix
from fitloom.functions.draws import Draws
from fitloom.models.logistic import MAX_CLASSES
from fitloom.models.trees.bags import (
    Bag,
    Splits,
    coalesce_bags,
    downcast_unsigned,
    route_rows,
)
from fitloom.models.trees.splits import NODE_SCHEMA, Groups, TreeParams, between, taken
from fitloom.parcels import Message, deliver, repack, unpack
from fitloom.storage import materialize

# Number of rows sampled for bin edges. Using their values as edges gives roughly equal-frequency bins.
EDGE_ROWS = 255
CELLS_PER_MERGE = 2**20
# A task flushes its buffered histograms once they exceed this size.
HELD_BYTES = 2**27
_SPLIT_SCHEMA = """tree_no int, node_no bigint, n_rows bigint, value double,
    feature int, threshold double, child_rows array<bigint>"""


class _Histogram(NamedTuple):
    """Partial histogram of a node over some blocks, covering the first ``n_features`` in the node's feature order.

    A slot is a (feature, bin) pair. A cell is a slot for regression, or a (slot, class) pair for classification.
    """

    n_features: int
    label_range: tuple[float, float]
    slots: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    cells: np.ndarray
    weights: np.ndarray
    label_sums: np.ndarray | None

    @property
    def n_bytes(self) -> int:
        return sum(field.nbytes for field in self if isinstance(field, np.ndarray))


@dataclass(frozen=True)
class TreeTops:
    """The large ``nodes`` of all trees and each tree's splits (``cuts``). Both are empty if a tree fits in one task."""

    nodes: list[dict]
    cuts: list[Splits]

    def handed_down(self, bags: DataFrame) -> DataFrame:
        """Return messages with the rows, weights and keys of each subtree root, ordered by block."""
        leaves = self._leaves()

        def build_payload(bag: Bag, tree_no: int, rows: np.ndarray) -> tuple:
            return (
                bag.rows.take(rows),
                bag.weights[tree_no][rows],
                None if bag.keys is None else bag.keys.take(rows),
            )

        return _route_to_frontier(
            bags, self.cuts, lambda node: node not in leaves, build_payload
        )

    def table(self, bags: DataFrame, key_type: str | None) -> DataFrame:
        """Return the nodes as a DataFrame. With a ``key_type``, each leaf lists its sampled keys in ``drawn``."""
        column_names = StructType.fromDDL(NODE_SCHEMA).names
        leaves = self._leaves()
        n_trees = len(self.cuts)
        nodes_df = create_local_df(
            bags.sparkSession,
            ([node.get(name) for name in column_names] for node in self.nodes),
            NODE_SCHEMA,
        )
        if not key_type or not leaves:
            return (
                nodes_df.withColumn("drawn", F.lit(None).cast(f"array<{key_type}>"))
                if key_type
                else nodes_df
            )

        def get_sampled_keys(bag: Bag, tree_no: int, rows: np.ndarray) -> pa.Array:
            return bag.keys.take(np.repeat(rows, bag.weights[tree_no][rows]))

        def collect_leaf_keys(
            address: int, key_chunks: Iterator[pa.Array]
        ) -> list[pa.Table]:
            (node_no, tree_no), keys = divmod(address, n_trees), pa.concat_arrays(
                list(key_chunks)
            )
            key_list = pa.ListArray.from_arrays([0, len(keys)], keys)
            return [
                pa.table(
                    {"tree_no": [tree_no], "node_no": [node_no], "drawn": key_list}
                )
            ]

        shuffled_df = deliver(
            _route_to_frontier(
                bags, self.cuts, lambda node: node in leaves, get_sampled_keys
            ),
            bags.rdd.getNumPartitions(),
        )
        leaf_keys_df = unpack(
            shuffled_df,
            collect_leaf_keys,
            f"tree_no int, node_no bigint, drawn array<{key_type}>",
        )
        return nodes_df.join(
            leaf_keys_df.hint("merge"), ["tree_no", "node_no"], "left"
        ).select(*column_names, "drawn")

    def _leaves(self) -> set[tuple[int, int]]:
        return {
            (node["tree_no"], node["node_no"])
            for node in self.nodes
            if node["feature"] is None
        }


def compute_bin_edges(rows: DataFrame, seed: int) -> list[np.ndarray]:
    """Compute the bin edges of each feature. Each edge also gets its own bin, which isolates frequent values."""
    sample = (
        rows.orderBy(Draws(seed, "key").bits("edges"))
        .select("features")
        .limit(EDGE_ROWS)
        .toArrow()
    )
    return [np.unique(column) for column in to_matrix(sample[0]).T]


def grow_tree_tops(
    bags: DataFrame,
    bin_edges: list[np.ndarray],
    trees: int,
    rules: TreeParams,
    max_task_rows: int,
) -> TreeTops:
    """Grow the nodes that have more than ``max_task_rows`` samples. ``bags`` must be materialized."""
    nodes = []
    splits = [{} for _ in range(trees)]
    next_node_no = 1
    coalesced_bags = materialize(coalesce_bags(bags, trees))
    large_nodes = {(tree_no, 0) for tree_no in range(trees)}
    while large_nodes:
        level = (
            _find_best_splits(coalesced_bags, bin_edges, splits, large_nodes, rules)
            .toArrow()
            .sort_by("node_no")
            .to_pylist()
        )
        large_nodes = set()
        next_no_by_tree = [next_node_no] * trees
        for node in level:
            nodes.append(node | {"part": 0})
            if node["feature"] is not None:
                tree_no = node["tree_no"]
                nodes[-1]["left_no"] = left_no = next_no_by_tree[tree_no]
                splits[tree_no][node["node_no"]] = (
                    node["feature"],
                    node["threshold"],
                    left_no,
                )
                large_nodes |= {
                    (tree_no, left_no + side)
                    for side in (0, 1)
                    if node["child_rows"][side] > max_task_rows
                }
                next_no_by_tree[tree_no] += 2
        next_node_no = max(next_no_by_tree)
    return TreeTops(nodes, splits)


def _route_to_frontier(
    bags: DataFrame,
    splits: list[Splits],
    node_filter: Callable[[tuple], bool],
    content: Callable,
) -> DataFrame:
    """Route sampled rows to the frontier nodes that pass ``node_filter``, keyed by ``node_no * n_trees + tree_no``."""

    def route_bags(_: int, payloads: Iterator[tuple]) -> Iterator[Message]:
        for bag in map(Bag.of, payloads):
            matrix = bag.rows.lines()
            for tree_no, weights in bag.weights.items():
                for node_no, rows in route_rows(
                    splits[tree_no], matrix, np.flatnonzero(weights > 0)
                ):
                    if node_filter((tree_no, node_no)):
                        yield node_no * len(splits) + tree_no, bag.block, content(
                            bag, tree_no, rows
                        )

    return repack(bags, route_bags)


def _find_best_splits(
    bags: DataFrame,
    bin_edges: list[np.ndarray],
    splits: list[Splits],
    large_nodes: set,
    rules: TreeParams,
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_SPLIT_SCHEMA))
    n_trees = len(splits)
    n_bins = 2 * max(map(len, bin_edges)) + 1
    active_trees = {tree_no for tree_no, _ in large_nodes}
    n_partitions = bags.rdd.getNumPartitions()

    def get_feature_order(tree_no: int, node_no: int) -> np.ndarray:
        return (
            np.random.default_rng([rules.seed, tree_no, node_no])
            .random(len(bin_edges))
            .argsort()
        )

    def build_histograms(payloads: Iterator[tuple]) -> Iterator[tuple[int, _Histogram]]:
        for bag in (
            bag
            for bag in map(Bag.of, payloads)
            if not active_trees.isdisjoint(bag.weights)
        ):
            matrix = bag.rows.lines()
            bins = [
                downcast_unsigned(
                    edges.searchsorted(values) + edges.searchsorted(values, "right")
                )
                for edges, values in zip(bin_edges, matrix)
            ]
            for tree_no in active_trees.intersection(bag.weights):
                weights = bag.weights[tree_no]
                for node_no, rows in route_rows(
                    splits[tree_no], matrix, np.flatnonzero(weights > 0)
                ):
                    if (tree_no, node_no) in large_nodes:
                        histogram = _build_histogram(
                            matrix,
                            bins,
                            n_bins,
                            rows,
                            weights[rows],
                            get_feature_order(tree_no, node_no),
                            rules,
                        )
                        yield node_no * n_trees + tree_no, histogram

    def pre_aggregate(
        partition_no: int, payloads: Iterator[tuple]
    ) -> Iterator[Message]:
        for batch_no, batch in enumerate(
            _merge_histograms_by_address(build_histograms(payloads))
        ):
            yield from (
                (address, batch_no * n_partitions + partition_no, tuple(histogram))
                for address, histogram in batch.items()
            )

    def select_split(address: int, partials: Iterator[tuple]) -> list[pa.Table]:
        node_no, tree_no = divmod(address, n_trees)
        split = _split_node(
            *_merged(
                map(_Histogram._make, partials),
                n_bins,
                get_feature_order(tree_no, node_no),
                rules,
            ),
            rules,
        )
        return [
            pa.Table.from_pylist(
                [{"tree_no": tree_no, "node_no": node_no} | split], schema
            )
        ]

    return unpack(
        deliver(repack(bags, pre_aggregate), n_partitions), select_split, _SPLIT_SCHEMA
    )


def _build_histogram(
    matrix: np.ndarray,
    bins: list,
    n_bins: int,
    rows: np.ndarray,
    weights: np.ndarray,
    order: np.ndarray,
    rules: TreeParams,
) -> _Histogram:
    """Build a node's histogram for one block, stopping once enough features vary in the block.

    A node only tries the first non-constant features in ``order``, so later ones cannot affect its split.
    """
    labels = taken(matrix[-1], rows)
    feature_histograms = []
    n_varying = 0
    bin_stats = (weights * 1.0, weights * labels)
    for position, feature in enumerate(order):
        row_bins, values = taken(bins[feature], rows).astype(np.intp), taken(
            matrix[feature], rows
        )
        lows = np.full(n_bins, np.inf)
        highs = np.full(n_bins, -np.inf)
        np.minimum.at(lows, row_bins, values)
        np.maximum.at(highs, row_bins, values)
        nonempty = np.flatnonzero(lows <= highs)
        if rules.classify:
            sample_cells = np.repeat(
                (row_bins * MAX_CLASSES + labels).astype(np.int32), weights
            )
            cells, *sums = np.unique(sample_cells, return_counts=True)
            cells = cells.astype(np.int64) + position * n_bins * MAX_CLASSES
        else:
            cells = nonempty + position * n_bins
            sums = [np.bincount(row_bins, stat)[nonempty] for stat in bin_stats]
        feature_histograms.append(
            (
                nonempty + position * n_bins,
                lows[nonempty],
                highs[nonempty],
                cells,
                *sums,
            )
        )
        n_varying += lows[nonempty[0]] < highs[nonempty[-1]]
        if n_varying == rules.tried_features:
            break
    slots, lows, highs, cells, counts, *sums = map(
        np.concatenate, zip(*feature_histograms)
    )
    cell_fields = (
        downcast_unsigned(cells),
        downcast_unsigned(counts),
        sums[0] if sums else None,
    )
    return _Histogram(
        len(feature_histograms),
        (labels.min(), labels.max()),
        downcast_unsigned(slots),
        lows,
        highs,
        *cell_fields,
    )


def _merge_histograms_by_address(
    histograms: Iterable[tuple[int, _Histogram]],
) -> Iterator[dict[int, _Histogram]]:
    """Sum the histograms by address, flushing a batch early whenever the buffer exceeds ``HELD_BYTES``."""
    buffer, n_bytes = {}, 0
    for address, histogram in histograms:
        if address in buffer:
            n_bytes -= buffer[address].n_bytes
            histogram = _sum_histograms([buffer[address], histogram])
        buffer[address], n_bytes = histogram, n_bytes + histogram.n_bytes
        if n_bytes > HELD_BYTES:
            yield buffer
            buffer, n_bytes = {}, 0
    yield buffer


def _sum_histograms(partials: list[_Histogram]) -> _Histogram:
    """Sum partial histograms. The result is complete only for the features that all of them cover."""
    n_features, label_ranges, slots, lows, highs, cells, weights, label_sums = zip(
        *partials
    )
    slots = np.concatenate(slots)
    cells = np.concatenate(cells)
    slot_order = slots.argsort(kind="stable")
    cell_order = cells.argsort(kind="stable")
    slots = slots[slot_order]
    cells = cells[cell_order]
    slot_starts = Groups(slots).starts
    cell_groups = Groups(cells)
    return _Histogram(
        min(n_features),
        (np.min(label_ranges), np.max(label_ranges)),
        slots[slot_starts],
        np.minimum.reduceat(np.concatenate(lows)[slot_order], slot_starts),
        np.maximum.reduceat(np.concatenate(highs)[slot_order], slot_starts),
        cells[cell_groups.starts],
        downcast_unsigned(
            np.bincount(cell_groups.of, np.concatenate(weights)[cell_order])
        ),
        (
            None
            if label_sums[0] is None
            else np.bincount(cell_groups.of, np.concatenate(label_sums)[cell_order])
        ),
    )


def _merged(
    partials: Iterator[_Histogram], n_bins: int, order: np.ndarray, rules: TreeParams
) -> tuple[dict, bool]:
    """Return the merged cells of the features that every block covers, in ``order``, and whether the node is pure."""
    total = next(partials)
    for chunk in chunk_by_size(
        partials, lambda histogram: len(histogram.cells), CELLS_PER_MERGE
    ):
        total = _sum_histograms([total, *chunk])
    cells = total.cells.astype(np.int64)
    weights = total.weights * 1.0
    label_sums = total.label_sums
    slots, labels = (
        np.divmod(cells, MAX_CLASSES)
        if rules.classify
        else (cells, label_sums / weights)
    )
    feature_positions, bins = np.divmod(slots, n_bins)
    merged = {
        "feature": order[feature_positions],
        "bin": bins,
        "label": labels * 1.0,
        "weight": weights,
    }
    slot_indices, (min_label, max_label) = (
        total.slots.searchsorted(slots),
        total.label_range,
    )
    merged |= {"low": total.lows[slot_indices], "high": total.highs[slot_indices]}
    return {
        name: values[feature_positions < total.n_features]
        for name, values in merged.items()
    }, min_label == max_label


def _split_node(cells: dict[str, np.ndarray], is_pure: bool, rules: TreeParams) -> dict:
    """Build a leaf or split node from its histogram. ``child_rows`` holds upper bounds on the two child sizes."""
    feature_groups = Groups(cells["feature"])
    labels = cells["label"]
    weights = cells["weight"]
    lows = np.minimum.reduceat(cells["low"], feature_groups.starts)
    highs = np.maximum.reduceat(cells["high"], feature_groups.starts)
    size = int(feature_groups.sums(weights)[0])
    node = {"n_rows": size, "value": rules.values(feature_groups, labels, weights)[0]}
    if size < rules.min_split_rows or is_pure or (lows == highs).all():
        return node
    candidates = np.flatnonzero(lows < highs)[: rules.tried_features]
    gains = rules.gains(feature_groups, cells["bin"], labels, weights)
    best = max(feature_groups.best(gains)[candidates], key=gains.__getitem__)
    feature = int(cells["feature"][best])
    if gains[best] == -np.inf:
        # Values vary only within a single bin, so split at the midpoint of the range. The child sizes are unknown.
        low = lows[feature_groups.of[best]]
        high = highs[feature_groups.of[best]]
        child_rows = [size, size]
    else:
        in_feature = cells["feature"] == feature
        is_left = cells["bin"] <= cells["bin"][best]
        low = cells["high"][in_feature & is_left].max()
        high = cells["low"][in_feature & ~is_left].min()
        child_rows = [
            int(weights[in_feature & side].sum()) for side in (is_left, ~is_left)
        ]
    return node | {
        "feature": feature,
        "threshold": float(between(low, high)),
        "child_rows": child_rows,
    }
