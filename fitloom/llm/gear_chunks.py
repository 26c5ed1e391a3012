"""Content-defined chunking of text with a gear rolling hash (Xia et al., 2014).

A chunk ends after every word whose hash is a local minimum within a few words on either side. Unlike a bit mask test
with a minimum chunk size, this rule depends only on nearby words, so boundaries resynchronize within a few words of
an insertion. The hash skips whitespace, so rewrapping a text does not move any boundary. All tied words become
boundaries, so text that repeats a short pattern is split at every repetition.
"""

import numpy as np

from fitloom.llm.text_arrays import (
    GOLDEN,
    Spans,
    Texts,
    sizes_to_bounds,
    splitmix64,
    group_ids,
)

# Each byte shifts the hash by one bit, so the window size in bytes equals the hash width in bits.
WINDOW_BYTES = 16
GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN).astype(np.uint16)
# UTF-8 lead bytes of kana and common CJK ideographs. Each such character counts as a word.
IDEOGRAPH_LEAD_BYTES = range(0xE3, 0xEA)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, vectorized by doubling the window."""
    hashes, window = GEAR_TABLE.take(data), 1
    while window < WINDOW_BYTES:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def split_words(texts: Texts) -> Spans:
    """Split texts on whitespace, also starting a new word at every ideograph."""
    words = texts.words()
    ideograph_starts = np.flatnonzero(
        (texts.data >= IDEOGRAPH_LEAD_BYTES.start)
        & (texts.data < IDEOGRAPH_LEAD_BYTES.stop)
    )
    if not len(ideograph_starts):
        return words
    split_points = np.setdiff1d(ideograph_starts, words.starts, assume_unique=True)
    return texts.spans(
        np.sort(np.append(words.starts, split_points)),
        np.sort(np.append(words.ends, split_points)),
    )


def find_chunk_bounds(texts: Texts, words: Spans, radius: int) -> np.ndarray:
    """Return chunk boundaries as word indices. Chunks average ``2 * radius + 1`` words and never span two texts."""
    text_ids = group_ids(words.bounds)
    offsets = sizes_to_bounds(words.ends - words.starts)
    hashes = gear_hashes(texts.data[texts.in_word()])[offsets[1:] - 1].astype(np.int32)
    # At the start of a text the hash window still overlaps the previous text, which must not affect boundaries.
    in_warmup = offsets[1:] - offsets[words.bounds[text_ids]] < WINDOW_BYTES
    hashes[in_warmup] = 2**WINDOW_BYTES
    is_last_word = np.diff(text_ids, append=-1) != 0
    hashes[is_last_word] = -1
    is_local_min = ~in_warmup
    for distance in range(1, radius + 1):
        is_local_min[distance:] &= hashes[distance:] <= hashes[:-distance]
        is_local_min[:-distance] &= hashes[:-distance] <= hashes[distance:]
    is_local_min[:radius] = False
    return np.append(0, np.flatnonzero(is_local_min | is_last_word) + 1)
