"""Level-wise subtree growth with exact splits, for nodes that fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.models.trees.bags import Packed
from fitloom.models.trees.presorted import grow_presorted
from fitloom.models.trees.splits import (
    NODE_SCHEMA,
    Groups,
    TreeParams,
    between,
    sort_pairs,
)
from fitloom.parcels import unpack

# Non-root node IDs in part p start at (p + 1) times this, to avoid collisions with the tree top and other parts.
NODE_IDS_PER_PART = 2**32
# Splits are evaluated in batches of about this many rows so that their sums stay in the CPU cache.
ENTRIES_PER_BATCH = 2**15


def grow_subtrees(
    samples_df: DataFrame, trees: int, rules: TreeParams, key_type: str | None
) -> DataFrame:
    """Grow a subtree for each root in the shuffled output of ``TreeTops.handed_down`` and return the nodes.

    With a ``key_type``, each leaf lists its sampled keys in ``drawn``, in ascending order and including duplicates.
    """

    def build_node_table(address: int, payloads: Iterator[tuple]) -> list[pa.Table]:
        (part, tree_no), (packed_rows, weights, keys) = divmod(address, trees), zip(
            *payloads
        )
        matrix = np.hstack([Packed(*packed).lines() for packed in packed_rows])
        weights = np.concatenate(weights)
        random = np.random.default_rng([rules.seed, tree_no, part])
        grow_fn = (
            _grow_subtree
            if rules.classify or rules.tried_features < len(matrix) - 1
            else grow_presorted
        )
        nodes, leaves = grow_fn(matrix[:-1], matrix[-1], weights * 1.0, rules, random)
        node_ids = np.arange(len(nodes["left"]))
        is_leaf = nodes["left"] < 0
        id_offset = (part + 1) * NODE_IDS_PER_PART
        table = {
            "tree_no": np.full(len(node_ids), tree_no, np.int32),
            "part": np.full(len(node_ids), part),
            "node_no": np.where(node_ids, id_offset + node_ids, part),
            "n_rows": nodes["size"].astype(np.int64),
            "value": nodes["value"],
            "feature": pa.array(nodes["feature"], pa.int32(), is_leaf),
            "threshold": pa.array(nodes["threshold"], mask=is_leaf),
            "left_no": pa.array(id_offset + nodes["left"], mask=is_leaf),
        }
        if key_type:
            order = np.argsort(leaves, kind="stable")
            end_offsets = np.cumsum(table["n_rows"] * is_leaf)
            sampled_keys = pa.concat_arrays(keys).take(np.repeat(order, weights[order]))
            table["drawn"] = pa.ListArray.from_arrays(
                np.append(0, end_offsets), sampled_keys, mask=pa.array(~is_leaf)
            )
        return [pa.table(table)]

    return unpack(
        samples_df,
        build_node_table,
        NODE_SCHEMA + (f", drawn array<{key_type}>" if key_type else ""),
    )


def _grow_subtree(
    lines: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rules: TreeParams,
    random: np.random.Generator,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Grow a subtree from the feature-major matrix ``lines``.

    Return the nodes in level order and each row's leaf index. ``left`` is the left child's index, or -1 for a leaf.
    """
    distinct, ranks = zip(*map(np.unique_inverse, lines))
    n_distinct = np.array([len(values) for values in distinct])
    ranks = np.column_stack(ranks).astype(np.int32)
    distinct, feature_offsets = (
        np.concatenate(distinct),
        np.cumsum(n_distinct) - n_distinct,
    )
    rows = np.arange(len(labels))
    row_nodes = np.zeros(len(labels), np.int64)
    levels = []
    n_nodes = 0
    while len(rows):
        nodes = Groups(row_nodes.take(rows))
        level_data = (ranks.take(rows, axis=0), labels.take(rows), weights.take(rows))
        level_ranks, level_labels, level_weights = level_data
        sizes = nodes.sums(level_weights)
        varying = nodes.vary(level_ranks)
        should_split = (
            (sizes >= rules.min_split_rows)
            & nodes.vary(level_labels)
            & varying.any(axis=1)
        )
        feature = np.full(len(sizes), -1)
        threshold = np.zeros(len(sizes))
        left = np.full(len(sizes), -1)
        levels.append(
            (
                sizes,
                rules.values(nodes, level_labels, level_weights),
                feature,
                threshold,
                left,
            )
        )
        n_nodes += len(sizes)
        if not should_split.any():
            break

        sampled_features = rules.candidates(varying, random)
        candidate_nodes, feature_positions = np.nonzero(
            np.take_along_axis(varying, sampled_features, 1) & should_split[:, None]
        )
        columns = sampled_features[candidate_nodes, feature_positions]
        gains, low_ranks, high_ranks = _attempts(
            nodes, candidate_nodes, columns, n_distinct[columns], *level_data, rules
        )
        best = Groups(candidate_nodes).best(gains)

        best_features = columns[best]
        max_left_rank = np.zeros(len(sizes), np.int32)
        feature[should_split], max_left_rank[should_split], left[should_split] = (
            best_features,
            low_ranks[best],
            n_nodes + 2 * np.arange(len(best)),
        )
        threshold[should_split] = between(
            distinct[feature_offsets[best_features] + low_ranks[best]],
            distinct[feature_offsets[best_features] + high_ranks[best]],
        )
        active = np.flatnonzero(should_split.take(nodes.of))
        rows = rows.take(active)
        parents = nodes.of.take(active)
        goes_right = level_ranks.take(
            active * len(lines) + feature.take(parents)
        ) > max_left_rank.take(parents)
        row_nodes[rows] = children = left.take(parents) + goes_right
        _, rows = sort_pairs(children, rows, len(labels))
    return (
        dict(
            zip(
                ["size", "value", "feature", "threshold", "left"],
                map(np.concatenate, zip(*levels)),
            )
        ),
        row_nodes,
    )


def _attempts(
    nodes: Groups,
    candidate_nodes: np.ndarray,
    columns: np.ndarray,
    n_distinct: np.ndarray,
    ranks: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rules: TreeParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the best split of each (node, feature) pair given by ``candidate_nodes`` and ``columns``.

    Return the gains and the ranks on either side of each split. When a node has more rows than the feature has distinct
    values, the rows are aggregated into a histogram instead of being sorted.
    """
    (n_rows, n_features), n_classes = ranks.shape, (
        int(labels.max()) + 1 if rules.classify else 1
    )
    lengths = np.diff(nodes.starts, append=n_rows)[candidate_nodes]
    n_cells = n_distinct * n_classes
    gains, (low_ranks, high_ranks) = np.empty(
        len(candidate_nodes), np.float32
    ), np.empty((2, len(candidate_nodes)), np.int64)

    def evaluate_batch(batch: np.ndarray, use_histogram: bool) -> None:
        sizes = lengths[batch]
        rows = np.repeat(
            nodes.starts[candidate_nodes[batch]] - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
        entry_ranks = ranks.take(rows * n_features + np.repeat(columns[batch], sizes))
        if use_histogram:
            cell_offsets = np.cumsum(n_cells[batch]) - n_cells[batch]
            row_weights = weights.take(rows)
            cells = np.repeat(cell_offsets, sizes)
            cells += (
                entry_ranks * n_classes + labels.take(rows).astype(np.intp)
                if rules.classify
                else entry_ranks
            )
            entry_weights = np.bincount(cells, row_weights)
            nonempty = np.flatnonzero(entry_weights > 0)
            group_keys = np.repeat(np.arange(len(batch)), n_cells[batch])[nonempty]
            entry_weights = entry_weights[nonempty]
            entry_ranks = nonempty - cell_offsets[group_keys]
            if rules.classify:
                entry_ranks, entry_labels = np.divmod(entry_ranks, n_classes)
            else:
                entry_labels = (
                    np.bincount(cells, row_weights * labels.take(rows))[nonempty]
                    / entry_weights
                )
        else:
            group_keys = np.repeat(np.arange(len(batch)) * n_distinct.max(), sizes)
            sort_keys, rows = sort_pairs(group_keys + entry_ranks, rows, n_rows)
            entry_ranks = sort_keys - group_keys
            entry_labels = labels.take(rows)
            entry_weights = weights.take(rows)
        groups = Groups(group_keys)
        entry_gains = rules.gains(groups, entry_ranks, entry_labels, entry_weights)
        best = groups.best(entry_gains)
        gains[batch], low_ranks[batch], high_ranks[batch] = (
            entry_gains[best],
            entry_ranks[best],
            entry_ranks[best + 1],
        )

    for use_histogram in (True, False):
        if len(selected := np.flatnonzero((n_cells <= lengths) == use_histogram)):
            for batch in np.split(
                selected,
                Groups(np.cumsum(lengths[selected]) // ENTRIES_PER_BATCH).starts[1:],
            ):
                evaluate_batch(batch, use_histogram)
    return gains, low_ranks, high_ranks
