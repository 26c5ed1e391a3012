"""Minimum-cost path search with lexicographic tie-breaking on the edit script, without copying scripts.

Candidate scripts usually share long prefixes, so they are stored as linked nodes with structural sharing. Two scripts
are compared at the end of their longest common prefix, which binary lifting finds in a logarithmic number of jumps.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

# A Mersenne prime modulus and an arbitrary base for the polynomial hash.
HASH_MODULUS, HASH_BASE = 2**61 - 1, 1_000_003


class Prefix:
    """An edit script node: the last ``letter``, a rolling ``hash`` of all letters, and the 2**k-th ``ancestors``."""

    __slots__ = ("ancestors", "hash", "length", "letter")

    def __init__(self, parent: "Prefix | None" = None, letter: int = 0):
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * HASH_BASE + letter) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def extended(self, letters: Iterable[int]) -> "Prefix":
        """Return this script with ``letters`` appended, leaving the original unchanged."""
        node = self
        for letter in letters:
            node = Prefix(node, letter)
        return node

    def letters(self) -> list[int]:
        """Return the letters of the script from first to last."""
        node, reversed_letters = self, []
        while node.length:
            reversed_letters.append(node.letter)
            node = node.ancestors[0]
        return reversed_letters[::-1]

    def __lt__(self, other: "Prefix") -> bool:
        left = self._shortened(other.length)
        right = other._shortened(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # Matching hashes suggest that all earlier letters are equal. Reaching a shared node confirms it, usually after
        # one step; after a hash collision, the loop continues to the actual first difference.
        is_less = self.length < other.length
        while left is not right and left.length:
            if left.letter != right.letter:
                is_less = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def _shortened(self, length: int) -> "Prefix":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


class Transition(NamedTuple):
    """A weighted edge from state ``source`` to state ``target`` that appends ``letters`` to the script."""

    source: int
    target: int
    cost: int
    letters: Sequence[int]


class Path(NamedTuple):
    """A candidate path, ordered by cost and then lexicographically by script."""

    cost: int
    script: Prefix


def find_min_cost_paths(
    start: int, steps: Iterable[Iterable[Transition]]
) -> dict[int, Path]:
    """Return the minimum-cost path to every state reachable by taking one transition per step.

    Keeping one path per state is exact as long as no script is a prefix of another candidate with the same cost.
    """
    paths = {start: Path(0, Prefix())}
    for transitions in steps:
        candidates = sorted(
            (paths[edge.source].cost + edge.cost, edge)
            for edge in transitions
            if edge.source in paths
        )
        next_paths = {}
        for cost, edge in candidates:
            best = next_paths.get(edge.target)
            if best is None or cost == best.cost:
                script = paths[edge.source].script.extended(edge.letters)
                if best is None or script < best.script:
                    next_paths[edge.target] = Path(cost, script)
        paths = next_paths
    return paths
