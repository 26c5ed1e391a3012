"""Deterministic random numbers derived from a seed and a row's key.

``rand()`` changes with partitioning and task retries. Hashing the key gives the same value regardless of
where or how often a row is computed.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.numbers import ColumnOrName

MANTISSA_BITS = 53


class Draws:
    """Deterministic random generator for rows identified by ``keys``. Each ``name`` is an independent stream."""

    def __init__(self, seed: int, *keys: ColumnOrName):
        self._seed = seed
        self._keys = keys

    def per(self, *keys: ColumnOrName) -> "Draws":
        """Return a generator that is also keyed by additional columns, such as a position within the row."""
        return Draws(self._seed, *self._keys, *keys)

    def bits(self, name: str) -> Column:
        """Return 64 random bits. Sorting by them puts rows in random order."""
        return F.xxhash64(F.lit(f"{self._seed}/{name}"), *self._keys)

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from ``[low, high)``."""
        mantissa = F.shiftrightunsigned(self.bits(name), 64 - MANTISSA_BITS)
        return mantissa * ((high - low) / 2**MANTISSA_BITS) + low

    def normal(self, name: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(1 - self.uniform(f"{name}/radius")))
        return radius * F.cos(self.uniform(f"{name}/angle", 0.0, math.tau))

    def chance(self, name: str, probability: float) -> Column:
        """Sample a Bernoulli variable that is true with the given probability."""
        return self.uniform(name) < probability

    def below(self, name: str, upper_bound: int | Column) -> Column:
        """Sample an integer from ``[0, upper_bound)``. The bound must be positive."""
        return F.pmod(self.bits(name), upper_bound)

    def element(self, name: str, array: ColumnOrName) -> Column:
        """Sample one element of an array, or return null if it is empty."""
        size = F.array_size(array)
        return F.when(size > 0, F.get(array, self.below(name, size).cast("int")))

    def category(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample one key of ``weights`` with probability proportional to its value."""
        if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
            raise ValueError(
                f"Shares must be non-negative and not all zero, got {weights}."
            )
        sample = self.uniform(name, 0.0, sum(weights.values()))
        *labels, last_label = weights
        cases = (
            F.when(sample < cutoff, label)
            for label, cutoff in zip(labels, accumulate(weights.values()))
        )
        return F.coalesce(*cases, F.lit(last_label))
