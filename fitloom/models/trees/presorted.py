"""Presorted growth of regression subtrees that try every feature, sorting each feature only once.

Each level lists all left children before all right children, so a stable partition of a feature's sort order by side
keeps every node's rows contiguous and sorted (Shafer, Agrawal and Mehta, 1996). One cumulative sum then evaluates all
candidate splits of a feature.
"""

import numpy as np

from fitloom.models.trees.bags import downcast_unsigned
from fitloom.models.trees.splits import TreeParams, between, sort_pairs, taken

_LEFT, _RIGHT, _ENDED = 0, 1, 2


def grow_presorted(
    lines: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rules: TreeParams,
    random: np.random.Generator,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Grow a subtree from the feature-major matrix ``lines``.

    Return the nodes in level order and each row's leaf index. ``left`` is the left child's index, or -1 for a leaf.
    """
    (n_features, n_rows), rows = lines.shape, np.arange(len(labels))
    ranks = [
        downcast_unsigned(np.unique_inverse(values).inverse_indices) for values in lines
    ]
    sort_orders = {
        feature: sort_pairs(feature_ranks.astype(np.int64), rows, n_rows)[1]
        for feature, feature_ranks in enumerate(ranks)
    }
    defaults = {"size": 0.0, "value": 0.0, "feature": -1, "threshold": 0.0, "left": -1}
    nodes = {
        name: np.full(2 * n_rows - 1, default) for name, default in defaults.items()
    }
    # Pack each row's weight and weighted residual from the node mean into a complex number to sum both in one pass.
    row_stats = weights.astype(complex)
    sides = np.empty(n_rows, np.int8)
    leaves = np.empty(n_rows, np.int64)
    lengths, node_ids, n_nodes = np.array([n_rows]), np.zeros(1, np.int64), 1
    while True:
        starts = np.cumsum(lengths) - lengths
        row_nodes = np.repeat(np.arange(len(lengths)), lengths)
        level_labels = taken(labels, rows)
        level_weights = taken(weights, rows)
        sizes = np.add.reduceat(level_weights, starts)
        first_labels = taken(level_labels, starts)
        label_offsets = level_labels - taken(first_labels, row_nodes)
        means = (
            first_labels
            + np.add.reduceat(level_weights * label_offsets, starts) / sizes
        )
        nodes["size"][node_ids], nodes["value"][node_ids] = sizes, means
        row_stats.imag[rows] = level_weights * (level_labels - taken(means, row_nodes))
        can_split_after = taken(
            (sizes >= rules.min_split_rows)
            & np.logical_or.reduceat(label_offsets != 0, starts),
            row_nodes,
        )
        can_split_after[starts - 1] = False

        candidates = {}
        for feature, order in sort_orders.items():
            sorted_ranks = taken(ranks[feature], order)
            if len(
                split_positions := np.flatnonzero(
                    (sorted_ranks[:-1] != sorted_ranks[1:]) & can_split_after[:-1]
                )
            ):
                candidate_nodes = taken(row_nodes, split_positions)
                candidates[feature] = (
                    split_positions,
                    candidate_nodes,
                    _compute_split_gains(
                        taken(row_stats, order),
                        starts,
                        sizes,
                        split_positions,
                        candidate_nodes,
                    ),
                )
        if not candidates:
            leaves[rows] = taken(node_ids, row_nodes)
            return {name: values[:n_nodes] for name, values in nodes.items()}, leaves

        level_offsets = node_ids - (n_nodes - len(node_ids))
        best_feature, last_left = _find_best_splits(
            candidates,
            random.random((len(node_ids), n_features)).take(level_offsets, axis=0),
        )
        threshold = np.zeros(len(node_ids))
        for feature in candidates:
            feature_nodes = np.flatnonzero(best_feature == feature)
            threshold[feature_nodes] = between(
                *taken(
                    lines[feature],
                    taken(
                        sort_orders[feature],
                        taken(last_left, feature_nodes) + [[0], [1]],
                    ),
                )
            )
        nodes["feature"][node_ids], nodes["threshold"][node_ids] = (
            best_feature,
            threshold,
        )
        split_nodes = np.flatnonzero(best_feature >= 0)
        cumulative_splits = np.cumsum(
            nodes["feature"][n_nodes - len(node_ids) : n_nodes] >= 0
        )
        left = (
            n_nodes
            - 2
            + 2 * taken(cumulative_splits, taken(level_offsets, split_nodes))
        )
        nodes["left"][taken(node_ids, split_nodes)] = left

        sides[rows] = taken(
            lines, taken(best_feature * n_rows, row_nodes) + rows
        ) > taken(threshold, row_nodes)
        finished = np.flatnonzero(taken(best_feature < 0, row_nodes))
        sides[taken(rows, finished)], leaves[taken(rows, finished)] = _ENDED, taken(
            node_ids, taken(row_nodes, finished)
        )
        rows, sort_orders = _partition_by_side(rows, sides), {
            feature: _partition_by_side(sort_orders[feature], sides)
            for feature in candidates
        }
        n_left = taken(last_left + 1 - starts, split_nodes)
        lengths = np.append(n_left, taken(lengths, split_nodes) - n_left)
        node_ids = np.append(left, left + 1)
        n_nodes += len(node_ids)


def _compute_split_gains(
    row_stats: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    split_positions: np.ndarray,
    candidate_nodes: np.ndarray,
) -> np.ndarray:
    """Compute each candidate split's reduction in squared error, in single precision as in ``TreeParams.gains``."""
    cumulative = np.cumsum(row_stats, out=row_stats)
    left = taken(cumulative, split_positions)
    total = taken(sizes, candidate_nodes)
    left -= taken(np.append(0, taken(cumulative, starts[1:] - 1)), candidate_nodes)
    gains = np.square(left.imag)
    gains *= total
    total -= left.real
    total *= left.real
    gains /= total
    return gains.astype(np.float32)


def _find_best_splits(
    candidates: dict[int, tuple], tie_breakers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature (-1 if none) and split position.

    Ties in gain go to the feature with the lowest tie-breaker, then to the first position.
    """
    max_gains = np.zeros(len(tie_breakers), np.float32)
    min_tie_breakers = np.ones(len(tie_breakers))
    best_feature, last_left = np.full((2, len(tie_breakers)), -1)
    for _, candidate_nodes, gains in candidates.values():
        np.maximum.at(max_gains, candidate_nodes, gains)
    for feature, (split_positions, candidate_nodes, gains) in candidates.items():
        max_indices = np.flatnonzero(gains == taken(max_gains, candidate_nodes))
        nodes = taken(candidate_nodes, max_indices)
        is_better = tie_breakers[nodes, feature] < taken(min_tie_breakers, nodes)
        is_better[1:] &= nodes[1:] != nodes[:-1]
        nodes = nodes.compress(is_better)
        best_feature[nodes], last_left[nodes], min_tie_breakers[nodes] = (
            feature,
            taken(split_positions, max_indices.compress(is_better)),
            tie_breakers[nodes, feature],
        )
    return best_feature, last_left


def _partition_by_side(order: np.ndarray, sides: np.ndarray) -> np.ndarray:
    ordered_sides = taken(sides, order)
    return taken(
        order,
        np.concatenate(
            [np.flatnonzero(ordered_sides == side) for side in (_LEFT, _RIGHT)]
        ),
    )
