"""Distributed prediction for trees stored as a DataFrame, with a bounded number of nodes per task.

Small trees are grouped so that one task evaluates several. For large trees, each block of rows is partitioned by the
tree top's splits and each piece is shuffled to the subtree it reaches, so no task needs a whole tree.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import coalesce_batches, group_indices_by_value, to_matrix
from fitloom.functions.arrays import indices
from fitloom.models.logistic import MAX_CLASSES
from fitloom.models.trees.bags import (
    Splits,
    Packed,
    iter_block_runs,
    downcast_unsigned,
    route_rows,
    rows_per_block,
)
from fitloom.models.trees.splits import Groups
from fitloom.parcels import Message, deliver, pack, repack, get_num_partitions, unpack

NODES_PER_TASK = 2**18
# Approximate number of feature and leaf values processed per replica of a node set, or aggregated per block.
VALUES_PER_TASK = 2**25

Nodes = dict[str, np.ndarray]


def verdicts(
    rows: DataFrame,
    nodes: DataFrame,
    width: int,
    classify: bool,
    drawn: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Predict each row's ``value`` as the mean or majority vote of its leaves in ``n_trees`` trees.

    ``rows`` must be materialized and have ``row_no`` and ``features`` columns; consecutive row numbers work best.
    For out-of-bag prediction, ``drawn`` takes the last two arguments of :func:`.bags.picks` and returns the in-bag rows
    that each tree must skip.
    """
    is_top = F.col("part") == 0
    tree_no = F.col("tree_no")
    max_tree_no, n_top_nodes, n_nodes = nodes.agg(
        F.max(tree_no), F.count_if(is_top), F.count("*")
    ).first()
    n_trees = (max_tree_no or 0) + 1
    n_rows = rows.count()
    if n_top_nodes < n_nodes:
        is_top_split = is_top & F.col("left_no").isNotNull()
        top_splits, nodes = _collect_top_splits(
            nodes.filter(is_top_split), n_trees
        ), nodes.filter(~is_top_split)
        root = F.when(is_top, F.col("node_no")).otherwise(F.col("part"))
    else:
        top_splits, root = [{}] * max(
            min(math.ceil(n_top_nodes / NODES_PER_TASK), n_trees), 1
        ), F.lit(0).cast("long")
    n_tree_groups = len(top_splits)
    n_parts = sum(len(splits) + 1 for splits in top_splits)
    n_values = n_rows * (n_trees + n_tree_groups * width)
    block_rows = max(min(rows_per_block(width), VALUES_PER_TASK // n_trees), 1)
    n_replicas = max(math.ceil(n_values / n_parts / VALUES_PER_TASK), 1)

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Message]:
        return (
            (block, 0, table)
            for block, table in iter_block_runs(batches, "row_no", block_rows)
        )

    def route_block(
        block: int, table: pa.Table, in_bag_masks: dict[int, np.ndarray]
    ) -> Iterator[Message]:
        table = table.sort_by("row_no")
        replica = np.random.default_rng(block).integers(n_replicas)
        positions = table["row_no"].to_numpy() % block_rows
        matrix = to_matrix(table["features"]).T.copy()
        packed = Packed.of(matrix)
        for tree_group, splits in enumerate(top_splits):
            eligible_rows = (
                np.flatnonzero(~in_bag_masks[tree_group][positions])
                if tree_group in in_bag_masks
                else np.arange(len(table))
            )
            for node_no, node_rows in route_rows(splits, matrix, eligible_rows):
                deltas = downcast_unsigned(np.diff(positions[node_rows], prepend=0))
                yield (
                    node_no * n_replicas + replica
                ) * n_tree_groups + tree_group, 0, (
                    block,
                    deltas,
                    packed.take(node_rows),
                )

    def route_all_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Message]:
        return (
            message
            for block, _, table in split_into_blocks(batches)
            for message in route_block(block, table, {})
        )

    def route_out_of_bag_rows(block: int, payloads: Iterator) -> Iterator[Message]:
        tables, in_bag_masks = [], {}
        for payload in payloads:
            if isinstance(payload, pa.Table):
                tables.append(payload)
            else:
                tree_id, deltas = payload
                in_bag_masks.setdefault(tree_id, np.zeros(block_rows, bool))[
                    deltas.cumsum(dtype=np.intp)
                ] = True
        return route_block(block, pa.concat_tables(tables), in_bag_masks)

    def traverse_trees(_: int, payloads: Iterator) -> Iterator[Message]:
        trees = {}
        for are_nodes, group in groupby(
            payloads, lambda payload: isinstance(payload, dict)
        ):
            if are_nodes:
                trees = {
                    tree_id: _to_traversal_arrays(tree)
                    for tree_id, tree in iter_sorted_trees(group)
                }
            elif trees:
                for block, deltas, packed in group:
                    matrix = Packed(*packed).lines()
                    values = np.array(
                        [_predict_tree(matrix, *tree) for tree in trees.values()]
                    )
                    yield block, min(trees), (
                        list(trees),
                        deltas,
                        downcast_unsigned(values) if classify else values,
                    )

    def aggregate_block(block: int, payloads: Iterator) -> list[pa.Table]:
        positions, values, counts = _aggregate_votes(payloads, block_rows, classify)
        return [
            pa.table(
                {
                    "row_no": block * block_rows + positions,
                    "value": values,
                    "n_trees": counts,
                }
            )
        ]

    replicated_nodes = nodes.withColumn("lane", F.explode(indices(F.lit(n_replicas))))
    address = (
        root * n_replicas + F.col("lane")
    ) * n_tree_groups + tree_no % n_tree_groups
    node_messages = pack_nodes(
        replicated_nodes, address, F.coalesce("threshold", "value").alias("number")
    )
    row_messages = pack(rows, route_all_rows)
    n_partitions = get_num_partitions(rows, 8 * n_rows * n_trees)
    in_bag_df = drawn(block_rows, lambda block, _: block) if drawn else None
    if drawn and n_tree_groups == n_trees:
        # Each tree gets its own copy of the rows, so its in-bag rows can be filtered out before that shuffle.
        row_messages = repack(
            deliver(pack(rows, split_into_blocks).union(in_bag_df), n_partitions),
            route_out_of_bag_rows,
        )
        in_bag_df = None
    votes = repack(
        deliver(
            node_messages.union(row_messages),
            get_num_partitions(rows, 4 * n_values + 8 * n_nodes),
        ),
        traverse_trees,
    )
    shuffled_df = deliver(
        votes if in_bag_df is None else votes.union(in_bag_df), n_partitions
    )
    return unpack(
        shuffled_df, aggregate_block, "row_no bigint, value double, n_trees bigint"
    )


def split_gains(nodes: DataFrame) -> DataFrame:
    """Return ``n_splits`` and their total squared error reduction (``gain``) per tree part and ``feature``."""
    max_tree_no, n_nodes = nodes.agg(F.max("tree_no"), F.count("*")).first()

    def sum_gains_by_feature(_: int, payloads: Iterator[Nodes]) -> Iterator[pa.Table]:
        for _, tree in iter_sorted_trees(payloads):
            internal = np.flatnonzero(tree["left_no"] >= 0)
            children = (
                np.searchsorted(tree["node_no"], tree["left_no"][internal])
                + np.arange(2)[:, None]
            )
            gains = (
                tree["n_rows"][children]
                * (tree["value"][children] - tree["value"][internal]) ** 2
            ).sum(axis=0)
            counts = np.bincount(tree["feature"][internal])
            sums = np.bincount(tree["feature"][internal], gains)
            used_features = np.flatnonzero(counts)
            yield pa.table(
                {
                    "feature": used_features,
                    "n_splits": counts[used_features],
                    "gain": sums[used_features],
                }
            )

    # A subtree root is also a child in the tree top, so duplicate it there as a leaf.
    subtree_roots = nodes.filter(
        (F.col("part") > 0) & (F.col("node_no") == F.col("part"))
    )
    all_nodes = nodes.unionByName(
        subtree_roots.withColumns({"part": F.lit(0), "left_no": F.lit(None)})
    )
    node_messages = pack_nodes(
        all_nodes,
        F.col("part") * ((max_tree_no or 0) + 1) + F.col("tree_no"),
        "n_rows",
        "value",
    )
    return unpack(
        deliver(node_messages, get_num_partitions(nodes, 16 * n_nodes)),
        sum_gains_by_feature,
        "feature int, n_splits bigint, gain double",
    )


def pack_nodes(nodes: DataFrame, address: Column, *columns: Column | str) -> DataFrame:
    """Pack node IDs, features and extra ``columns`` into messages with sort key -1. Nulls are encoded as -1."""

    def to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Message]:
        for chunk in coalesce_batches(batches, NODES_PER_TASK):
            arrays = {
                name: chunk[name].fill_null(-1).to_numpy()
                for name in chunk.column_names
            }
            for destination, positions in group_indices_by_value(arrays.pop("address")):
                yield destination, -1, {
                    name: values[positions] for name, values in arrays.items()
                }

    return pack(
        nodes.select(
            address.alias("address"),
            "tree_no",
            "node_no",
            "left_no",
            "feature",
            *columns
        ),
        to_messages,
    )


def iter_sorted_trees(payloads: Iterator[Nodes]) -> Iterator[tuple[int, Nodes]]:
    """Yield each ``tree_no`` with its nodes sorted by ``node_no``, from one address's :func:`pack_nodes` payloads."""
    chunks = list(payloads)
    nodes = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    for tree_no, positions in group_indices_by_value(nodes.pop("tree_no")):
        order = positions[np.argsort(nodes["node_no"][positions], kind="stable")]
        yield tree_no, {name: values[order] for name, values in nodes.items()}


def _collect_top_splits(internal_nodes: DataFrame, n_trees: int) -> list[Splits]:
    splits = [{} for _ in range(n_trees)]
    for tree_no, node_no, *split in internal_nodes.select(
        "tree_no", "node_no", "feature", "threshold", "left_no"
    ).collect():
        splits[tree_no][node_no] = tuple(split)
    return splits


def _to_traversal_arrays(tree: Nodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's feature, threshold (or value for a leaf) and left child index (0 for a leaf)."""
    return (
        tree["feature"].astype(np.intp),
        tree["number"],
        np.searchsorted(tree["node_no"], tree["left_no"]),
    )


def _predict_tree(
    matrix: np.ndarray,
    feature: np.ndarray,
    threshold_or_value: np.ndarray,
    left: np.ndarray,
) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    values = np.empty(matrix.shape[1])
    rows = np.arange(len(values))
    row_nodes = np.zeros(len(values), np.intp)
    while len(rows):
        children = left.take(row_nodes)
        if not children.all():
            finished = np.flatnonzero(children == 0)
            active = np.flatnonzero(children > 0)
            values[rows.take(finished)] = threshold_or_value.take(
                row_nodes.take(finished)
            )
            rows = rows.take(active)
            row_nodes = row_nodes.take(active)
            children = children.take(active)
        row_nodes = children + (
            matrix.take(feature.take(row_nodes) * len(values) + rows)
            > threshold_or_value.take(row_nodes)
        )
    return values


def _aggregate_votes(
    payloads: Iterator, block_rows: int, classify: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions in a block that received votes, with their predictions and vote counts.

    Any in-bag payloads must come first, followed by lists of trees with an array of leaf values for each tree.
    """
    in_bag_masks = {}
    class_votes = [np.zeros(0, np.int32)]
    sums = np.zeros(block_rows)
    counts = np.zeros(block_rows, np.int64)
    for trees, deltas, *leaf_values in payloads:
        positions = deltas.cumsum(dtype=np.intp)
        if not leaf_values:
            in_bag_masks.setdefault(trees, np.zeros(block_rows, bool))[positions] = True
            continue
        for tree_no, values in zip(trees, *leaf_values):
            eligible = (
                np.flatnonzero(~in_bag_masks[tree_no][positions])
                if tree_no in in_bag_masks
                else slice(None)
            )
            counts[positions[eligible]] += 1
            if classify:
                class_votes.append(
                    (positions[eligible] * MAX_CLASSES + values[eligible]).astype(
                        np.int32
                    )
                )
            else:
                sums[positions[eligible]] += values[eligible]
    scored = np.flatnonzero(counts)
    if not classify or not len(scored):
        return scored, sums[scored] / counts[scored], counts[scored]
    vote_keys, n_votes = np.unique(np.concatenate(class_votes), return_counts=True)
    return (
        scored,
        vote_keys[Groups(vote_keys // MAX_CLASSES).best(n_votes)] % MAX_CLASSES * 1.0,
        counts[scored],
    )
