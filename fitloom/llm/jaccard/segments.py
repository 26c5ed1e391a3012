"""Assign shingle sets to size bands and partition the shingle universe into segments for each band."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from fitloom.llm.jaccard.shingles import ShingleSets
from fitloom.llm.text_arrays import (
    sizes_to_bounds,
    splitmix64,
    group_ids,
    positions_in_group,
    group_sums,
)

FIRST_BAND_MAX_SIZE = 8
MAX_SET_SIZE = 2**31
# Each band has more segments than the pigeonhole principle requires, so a set can skip those with long posting lists.
SEGMENTS_PER_DIFFERENCE = 1.4
EXTRA_SEGMENTS = 8


class Segments(NamedTuple):
    """Shingle sets partitioned into segments.

    Each set has one entry in its home band, the band of its own size, and another in the next band if a similar set
    could fall there.
    """

    # Per band entry: the set index, the band, whether it is the set's home band, and the required sum of probe levels.
    owner: np.ndarray
    band: np.ndarray
    at_home: np.ndarray
    demand: np.ndarray
    # The offsets of the entries into the segment arrays, then each segment's signature and shingle count.
    bounds: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    # Each shingle's additive contribution to the signature of its segment.
    terms: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return np.repeat(self.signatures, self.sizes) - self.terms


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are linked if the Jaccard index of their ``width``-word shingles is at least ``threshold``."""

    threshold: Fraction
    width: int

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and a shingle needs a word."
            )

    def links(
        self, intersection_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the threshold, using exact integer arithmetic."""
        return (
            intersection_sizes * self.threshold.denominator
            >= (summed_sizes - intersection_sizes) * self.threshold.numerator
        )

    def cut(self, sets: ShingleSets) -> Segments:
        """Assign non-empty sets to bands and segment them. Two linked sets both appear in the larger set's band."""
        band_max_sizes = self._band_tops()
        sizes = np.diff(sets.bounds)
        home_band = np.searchsorted(band_max_sizes, sizes)
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        entry_bounds = sizes_to_bounds(
            (sizes > 0).astype(int) + (max_match_size > band_max_sizes[home_band])
        )
        set_ids = group_ids(entry_bounds)
        band = home_band[set_ids] + positions_in_group(entry_bounds)
        demand = (
            self._max_difference(
                sizes[set_ids]
                + np.minimum(max_match_size[set_ids], band_max_sizes[band])
            )
            + 1
        )

        n_segments = (
            SEGMENTS_PER_DIFFERENCE * self._max_difference(2 * band_max_sizes[band])
        ).astype(int) + EXTRA_SEGMENTS
        bounds = sizes_to_bounds(n_segments)
        member_bounds = sizes_to_bounds(sizes[set_ids])
        entry_ids = group_ids(member_bounds)
        hashes = sets.members[
            sets.bounds[set_ids][entry_ids] + positions_in_group(member_bounds)
        ]
        segment_ids = bounds[entry_ids] + (
            ((hashes >> 33).view(np.int64) * n_segments[entry_ids]) >> 31
        )
        segment_sizes = np.bincount(segment_ids, minlength=bounds[-1])
        terms = splitmix64(hashes)
        segment_salts = splitmix64(
            (np.repeat((band + 1) << 32, n_segments) + positions_in_group(bounds)).view(
                np.uint64
            )
        )
        signatures = segment_salts + group_sums(terms, sizes_to_bounds(segment_sizes))
        return Segments(
            set_ids,
            band,
            band == home_band[set_ids],
            demand,
            bounds,
            signatures,
            segment_sizes,
            terms,
        )

    def _band_tops(self) -> np.ndarray:
        max_sizes = [FIRST_BAND_MAX_SIZE]
        while max_sizes[-1] < MAX_SET_SIZE:
            max_sizes.append(math.ceil(max_sizes[-1] * max(2, 1 / self.threshold)))
        return np.array(max_sizes)

    def _max_difference(self, summed_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return summed_sizes * ratio.numerator // ratio.denominator
