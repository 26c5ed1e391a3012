"""Vectorized split finding across many nodes and features.

Entries are weighted labels, arranged in groups and sorted by a feature within each group. An entry represents either
a single row or all rows in one histogram bin.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

NODE_SCHEMA = """tree_no int, part bigint, node_no bigint, n_rows bigint, value double,
    feature int, threshold double, left_no bigint"""


class Groups:
    """Runs of consecutive equal keys in a non-empty array, with per-group aggregations."""

    def __init__(self, keys: np.ndarray):
        self._is_first = np.append(True, keys[1:] != keys[:-1])
        self.starts = np.flatnonzero(self._is_first)

    @cached_property
    def of(self) -> np.ndarray:
        """The zero-based group index of each entry."""
        return np.cumsum(self._is_first) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of each group."""
        return np.add.reduceat(values, self.starts)

    def running_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the inclusive cumulative sum within each group."""
        cumulative = np.cumsum(values)
        return cumulative - (cumulative[self.starts] - values[self.starts])[self.of]

    def vary(self, values: np.ndarray) -> np.ndarray:
        """Return whether each group has more than one distinct value, per column for 2-D input."""
        columns = values.reshape(len(values), -1)
        # Pad to whole 64-bit words so that eight columns are reduced at once.
        changes = np.zeros(
            (len(columns), columns.shape[1] + -columns.shape[1] % 8), bool
        )
        changes[1:, : columns.shape[1]] = columns[1:] != columns[:-1]
        words = changes.view(np.uint64)
        words[self.starts] = 0
        varying = np.bitwise_or.reduceat(words, self.starts).view(bool)[
            :, : columns.shape[1]
        ]
        return varying.reshape(len(self.starts), *values.shape[1:])

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest score in each group, taking the first on ties."""
        max_indices = np.flatnonzero(
            scores == np.maximum.reduceat(scores, self.starts)[self.of]
        )
        return max_indices[np.searchsorted(max_indices, self.starts)]


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. With ``classify``, labels are class indices and the criterion is Gini instead of variance.

    A node with at least ``min_split_rows`` samples is split unless its label or all of its features are constant. It
    tries a random subset of ``tried_features`` of its non-constant features.
    """

    classify: bool
    min_split_rows: int
    tried_features: int
    seed: int

    def values(
        self, nodes: Groups, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each node's mean label, or its majority class with ties going to the lowest class."""
        if not self.classify:
            first_labels = labels[nodes.starts]
            return first_labels + nodes.sums(
                weights * (labels - first_labels[nodes.of])
            ) / nodes.sums(weights)
        order, class_groups = _group_by_class(nodes, labels)
        first_indices = order[class_groups.starts]
        return labels[
            first_indices[
                Groups(nodes.of[first_indices]).best(class_groups.sums(weights[order]))
            ]
        ]

    def candidates(
        self, varying: np.ndarray, random: np.random.Generator
    ) -> np.ndarray:
        """Sample the candidate features of each node. Their random order also breaks ties between equal gains."""
        return np.argsort(random.random(varying.shape) - varying, axis=1)[
            :, : self.tried_features
        ]

    def gains(
        self,
        groups: Groups,
        feature_values: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the impurity decrease from splitting after each entry, or ``-inf`` where no split is possible."""
        left_weight = groups.running_sums(weights)
        total_weight = groups.sums(weights)[groups.of]
        right_weight = np.maximum(total_weight - left_weight, 1)
        if self.classify:
            order, class_groups = _group_by_class(groups, labels)
            class_cumsums = np.empty_like(weights)
            class_totals = np.empty_like(weights)
            class_cumsums[order] = class_groups.running_sums(weights[order])
            class_totals[order] = class_groups.sums(weights[order])[class_groups.of]
            # Moving an entry from right to left changes only one term in each sum of squared class counts.
            total_squares = groups.sums(weights * class_totals)[groups.of]
            left_squares = groups.running_sums(weights * (2 * class_cumsums - weights))
            right_squares = (
                total_squares
                + left_squares
                - 2 * groups.running_sums(weights * class_totals)
            )
            gains = (
                left_squares / left_weight
                + right_squares / right_weight
                - total_squares / total_weight
            )
        else:
            left_residual = groups.running_sums(
                weights
                * (labels - groups.sums(weights * labels)[groups.of] / total_weight)
            )
            gains = (
                left_residual
                * left_residual
                * total_weight
                / (left_weight * right_weight)
            )
        can_split = (left_weight < total_weight) & np.append(
            feature_values[:-1] < feature_values[1:], False
        )
        # Round to single precision so that summation order does not decide between equally good splits.
        return np.where(can_split, gains, -np.inf).astype(np.float32)


def between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return thresholds separating ``low`` from ``high``: the midpoint, or ``low`` if they are adjacent doubles."""
    midpoint = low / 2 + high / 2
    return np.where((low <= midpoint) & (midpoint < high), midpoint, low)


def taken(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds. Skipping NumPy's bounds check takes about half the time."""
    return values.take(indices, mode="wrap")


def sort_pairs(
    primary: np.ndarray, secondary: np.ndarray, bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort integer pairs by bit-packing them, which is faster than an argsort.

    Each pair must fit in 63 bits, with ``secondary`` below ``bound``.
    """
    bits = bound.bit_length()
    packed = primary << bits | secondary
    packed.sort()
    return packed >> bits, packed & (1 << bits) - 1


def _group_by_class(groups: Groups, labels: np.ndarray) -> tuple[np.ndarray, Groups]:
    keys = groups.of * (int(labels.max()) + 1) + labels.astype(np.int64)
    keys, order = sort_pairs(keys, np.arange(len(keys)), len(keys))
    return order, Groups(keys)
