"""Per-line text features, scaled to roughly the range 0 to 1."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.stop_words import STOP_WORDS
from fitloom.llm.text_arrays import (
    Spans,
    Texts,
    splitmix64,
    group_ids,
    is_duplicate,
    group_sums,
)

# Each class yields one feature. All other bytes, such as lowercase letters, form the implicit baseline class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
SENTENCE_END_BYTES = list(b'.!?"')
LONG_LINE_BYTES = 1000
LONG_WORD_BYTES = 12
N_FEATURES = len(CHARACTER_CLASSES) + 9


class LineFeatures(NamedTuple):
    """Feature matrix and character lengths of the non-blank lines, with the offsets that group them by text."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(strings: pa.Array) -> LineFeatures:
    """Compute features for every non-blank line, independently of the other texts in the batch."""
    texts = Texts.of(strings)
    words = texts.words()
    first_word_indices = np.append(
        np.searchsorted(words.starts, texts.lines().starts), len(words.starts)
    )
    word_bounds = np.unique(first_word_indices)
    lines = texts.spans(words.starts[word_bounds[:-1]], words.ends[word_bounds[1:] - 1])
    n_words = np.diff(word_bounds)
    n_bytes = lines.ends - lines.starts
    hashes = texts.hashes(words)
    word_bytes = group_sums(words.ends - words.starts, word_bounds)

    text_ids = group_ids(words.bounds)
    prev_hashes = _lag_within_text(hashes, words)
    word_flags = (
        pc.is_in(pa.array(hashes), pa.array(_stop_word_hashes())).to_numpy(
            zero_copy_only=False
        ),
        hashes == prev_hashes,
        _is_duplicate_in_group(hashes, group_ids(word_bounds)),
        _is_duplicate_in_group(
            splitmix64(splitmix64(_lag_within_text(prev_hashes, words)) + prev_hashes)
            + hashes,
            text_ids,
        ),
    )
    *class_counts, continuation_bytes = _count_char_classes(texts, lines)
    # Taking the square root keeps a few unusual characters significant without letting a line full of them dominate.
    ratios = [count / word_bytes for count in class_counts] + [
        group_sums(flags, word_bounds) / n_words for flags in word_flags
    ]
    features = (
        np.ones(len(n_words)),
        np.log1p(n_bytes) / np.log1p(LONG_LINE_BYTES),
        np.minimum(word_bytes / n_words / LONG_WORD_BYTES, 1.5),
        np.isin(texts.data[lines.ends - 1], SENTENCE_END_BYTES),
        _is_duplicate_in_group(texts.hashes(lines), group_ids(lines.bounds)),
        *map(np.sqrt, ratios),
    )
    return LineFeatures(
        np.column_stack(features), n_bytes - continuation_bytes, lines.bounds
    )


def _stop_word_hashes() -> np.ndarray:
    stop_words = Texts.of(pa.array([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]))
    return stop_words.hashes(stop_words.words())


def _lag_within_text(values: np.ndarray, words: Spans) -> np.ndarray:
    """Return the previous word's value, or 0 for the first word of each text."""
    shifted = np.append(np.uint64(0), values)
    shifted[words.bounds] = 0
    return shifted[:-1]


def _is_duplicate_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return is_duplicate(hashes + splitmix64(groups.astype(np.uint64)))


def _count_char_classes(texts: Texts, lines: Spans) -> np.ndarray:
    """Count bytes per character class and line. The last class counts UTF-8 continuation bytes."""
    class_bytes = [
        *(list(characters.encode()) for characters in CHARACTER_CLASSES),
        range(0x80, 0xC0),
    ]
    byte_to_class = np.full(256, -1, np.int8)
    for class_id, byte_values in enumerate(class_bytes):
        byte_to_class[byte_values] = class_id
    class_ids = byte_to_class.take(texts.data)
    positions = np.flatnonzero(class_ids >= 0)
    flat_indices = (np.searchsorted(lines.starts, positions, side="right") - 1) * len(
        class_bytes
    ) + class_ids[positions]
    return (
        np.bincount(flat_indices, minlength=len(lines.starts) * len(class_bytes))
        .reshape(-1, len(class_bytes))
        .T
    )
