"""Best-fit decreasing bin packing, planned on a histogram of item lengths (based on Ding et al., 2024).

Items of equal length are interchangeable, as are bins with equal free space. The algorithm can therefore assign runs
of items to ranges of bins in bulk, with the same result as placing items one at a time. The size of the plan depends
only on the capacity: each length splits off at most two ranges, and a bin holds fewer than
``sqrt(2 * capacity)`` distinct lengths.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Run(NamedTuple):
    """Assignment of the items of ``length`` ranked in ``[first_rank, end_rank)`` to consecutive bins starting at
    ``first_bin``. Each bin receives ``per_bin`` items and already has ``filled`` of its capacity in use.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    filled: int


class OpenBinIndex:
    """Index of open bin ranges by free space, backed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = {}

    def add(self, free_space: int, bins: range) -> None:
        """Register a range of bins that each have ``free_space`` remaining."""
        if free_space and bins:
            self._ranges.setdefault(free_space, []).append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of bins with the smallest free space that fits ``length``, in logarithmic time."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        bins = self._ranges[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Iterator[Run]:
    """Pack ``counts[length]`` items of each length into bins numbered consecutively from 0."""
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must lie between 1 and {capacity}.")
    open_bins, n_bins = OpenBinIndex(capacity), 0
    for length, count in sorted(counts.items(), reverse=True):
        placed = 0
        while remaining := count - placed:
            free_space, bins = open_bins.take_tightest(length) or (
                capacity,
                range(n_bins, n_bins + remaining),
            )
            # Once a bin receives an item, it remains the best fit for this length until no more items fit.
            per_bin = min(free_space // length, remaining)
            used_bins = bins[: remaining // per_bin]
            yield Run(
                length,
                placed,
                placed + per_bin * len(used_bins),
                used_bins.start,
                per_bin,
                capacity - free_space,
            )
            placed += per_bin * len(used_bins)
            open_bins.add(free_space - per_bin * length, used_bins)
            if free_space < capacity:
                open_bins.add(free_space, bins[len(used_bins) :])
            else:
                n_bins = used_bins.stop
