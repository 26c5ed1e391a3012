"""Compute word shingle sets for a batch of texts.

Only ASCII letters are lowercased. A text with fewer words than the shingle width yields a single shingle, and a text
with no words yields none.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.text_arrays import (
    GOLDEN,
    Texts,
    sizes_to_bounds,
    dictionary_encode_words,
    splitmix64,
    group_ids,
    positions_in_group,
    run_bounds,
)


class ShingleSets(NamedTuple):
    """The concatenated members of all sets, sorted ascending within each set, and the offsets that delimit the sets."""

    members: np.ndarray
    bounds: np.ndarray


def hashed_shingles(strings: pa.Array, width: int) -> ShingleSets:
    """Return shingles as 64-bit hashes, which are comparable across batches."""
    texts = Texts.of(pc.ascii_lower(strings))
    words = texts.words()
    padded, starts, bounds = _shingle_windows(texts.hashes(words), words.bounds, width)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN
        hashes += padded[offset : offset + len(hashes)]
    return _deduplicate_members(splitmix64(hashes[starts]), bounds)


def numbered_shingles(strings: pa.Array, width: int) -> ShingleSets:
    """Return shingles as collision-free, batch-local ids: two ids are equal if and only if their words are."""
    vocabulary, codes, word_bounds = dictionary_encode_words(pc.ascii_lower(strings))
    padded, starts, bounds = _shingle_windows(
        codes.astype(np.int64) + 1, word_bounds, width
    )
    shingle_ids = np.zeros(len(starts), np.int64)
    base = len(vocabulary) + 1
    for offset in range(width):
        shingle_ids = shingle_ids * base + padded[starts + offset]
        if offset == width - 1 or shingle_ids.max(initial=0) >= 2**62 // base:
            shingle_ids = (
                pa.array(shingle_ids)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
    return _deduplicate_members(shingle_ids, bounds)


def _shingle_windows(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words zero-padded after each text, each window's start index, and the window bounds per text."""
    n_words = np.diff(bounds)
    window_bounds = sizes_to_bounds(
        np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    )
    text_starts = bounds[:-1] + (width - 1) * np.arange(len(n_words))
    padded = np.insert(words, np.repeat(bounds[1:], width - 1), 0)
    return (
        padded,
        np.repeat(text_starts, np.diff(window_bounds))
        + positions_in_group(window_bounds),
        window_bounds,
    )


def _deduplicate_members(members: np.ndarray, bounds: np.ndarray) -> ShingleSets:
    for set_members in np.split(members, bounds[1:-1]):
        set_members.sort()
    first_indices = run_bounds(members, group_ids(bounds))[:-1]
    return ShingleSets(members[first_indices], np.searchsorted(first_indices, bounds))
