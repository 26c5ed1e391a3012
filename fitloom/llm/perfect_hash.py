"""A minimal perfect hash function for digests, built level by level as in BBHash (Limasset et al., 2017).

Each key is hashed to one bit of the first level. Bits hit by exactly one key are set, and colliding keys move on to
the next level. A key's slot is the number of set bits before its own, so ``n`` keys fill slots 0 to ``n - 1`` at
about 3.3 bits per key. An unknown key maps to an arbitrary slot or to none, so callers must compare it with the key
stored in that slot.
"""

from dataclasses import dataclass

import numpy as np

from fitloom.llm.text_arrays import splitmix64

BITS_PER_UNPLACED_KEY = 2
NO_SLOT = -1


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash stored as one packed bit array per level. Keys are the rows of a uint64 matrix."""

    levels: list[bytes]

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            n_bits = 8 * (BITS_PER_UNPLACED_KEY * len(keys) // 8 + 8)
            positions = _bit_positions(keys, len(levels), n_bits)
            hit_once = np.bincount(positions, minlength=n_bits) == 1
            if not hit_once.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("The keys of a perfect hash must be distinct.")
            levels.append(np.packbits(hit_once).tobytes())
            keys = keys[~hit_once[positions]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or ``NO_SLOT`` if it maps to none."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, packed_bits in enumerate(self.levels):
            bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8)).view(bool)
            ranks = np.cumsum(bits)
            positions = _bit_positions(keys[pending], level, len(bits))
            is_hit = bits[positions]
            slots[pending[is_hit]] = level_offset + ranks[positions[is_hit]] - 1
            pending = pending[~is_hit]
            level_offset = level_offset + ranks[-1]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = splitmix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        hashes = splitmix64(hashes ^ word)
    return (hashes % np.uint64(n_bits)).astype(np.intp)
