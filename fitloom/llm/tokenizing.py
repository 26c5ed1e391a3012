"""Batch tokenization that produces exactly the token IDs defined by a ``tokenizers`` file.

BPE merging is the expensive step, and most words recur. A plain byte-level tokenizer never merges across word
boundaries, so texts are split before spaces and each task encodes a fragment only once, using ``tiktoken`` with the
file's vocabulary. This is ten times as fast as ``tokenizers``, which is the fallback for all other tokenizer types.
"""

import json
import os
from array import array
from collections.abc import Callable, Iterable
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from fitloom.llm.text_arrays import (
    SPACE,
    to_binary_array,
    sizes_to_bounds,
    to_list_array,
    string_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points starting at U+0100.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
ASCII_DEL = 0x7F
# UTF-8 lead bytes of the two-byte characters starting at U+00C0, none of which is whitespace.
LETTER_LEAD_BYTES = range(0xC3, 0xE0)
MAX_CACHED_TOKENS = 2**20
FRAGMENTS_PER_CALL = 1000
# tiktoken's regex engine overflows its stack on a million consecutive spaces.
MAX_FAST_PATH_CHARS = 100_000


def load_tokenizer(path: str | None = None) -> tuple[str, Encoding | None]:
    """Load a tokenizer file and return the arguments for :func:`make_text_encoder`.

    Defaults to the byte-level tokenizer in ``TOKENIZER_DIR``.
    """
    tokenizer = Tokenizer.from_file(
        path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer_json := tokenizer.to_str())
    return tokenizer_json, (
        _build_tiktoken_encoding(config) if _is_plain_byte_level(config) else None
    )


def make_text_encoder(
    tokenizer_json: str, encoding: Encoding | None
) -> Callable[[pa.StringArray], pa.ListArray]:
    """Create a function that encodes non-null texts as token IDs without adding special tokens."""
    get_tokenizer = cache(partial(Tokenizer.from_str, tokenizer_json))

    def fallback_encode(text: str) -> list[int]:
        return get_tokenizer().encode(text, add_special_tokens=False).ids

    if encoding:
        return _FragmentEncoder(encoding, fallback_encode).encode
    return lambda texts: _to_id_list_array(map(fallback_encode, texts.to_pylist()))


class _FragmentEncoder:
    def __init__(self, encoding: Encoding, fallback_encode: Callable[[str], list[int]]):
        self._encode_quickly = partial(
            encoding.encode, allowed_special="all", disallowed_special=()
        )
        self._encode_plainly = fallback_encode
        self._token_bytes = np.fromiter(
            map(len, encoding.decode_tokens_bytes(range(encoding.n_vocab))), np.int64
        )
        self._fragments = pa.array([], pa.binary())
        self._ids = _to_id_list_array([])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        data, offsets = string_buffers(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[offsets] = is_split_point[_safe_split_points(data)] = True
        split_points = np.flatnonzero(is_split_point)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        ids = self._recall(fragments.dictionary).take(fragments.indices)
        return to_list_array(
            ids.flatten(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _recall(self, distinct_fragments: pa.BinaryArray) -> pa.ListArray:
        indices = (
            pc.index_in(distinct_fragments, self._fragments)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = distinct_fragments.filter(indices < 0)
        indices[indices < 0] = len(self._fragments) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(cache_misses.cast(pa.string()))]
        )
        if len(ids.values) <= MAX_CACHED_TOKENS:
            self._fragments, self._ids = (
                pa.concat_arrays([self._fragments, cache_misses]),
                ids,
            )
        return ids.take(indices)

    def _encode_new(self, fragments: pa.StringArray) -> pa.ListArray:
        """Encode uncached fragments. Space-prefixed words are batched, then split again using token byte lengths."""
        is_word = pc.match_substring_regex(fragments, r"\A [^\pZ\pC]+\z").to_numpy(
            zero_copy_only=False
        )
        data, offsets = string_buffers(fragments.filter(is_word))
        batches = to_binary_array(
            data, np.append(offsets[:-1:FRAGMENTS_PER_CALL], offsets[-1])
        )
        ids = self._encode_each(batches.cast(pa.string())).flatten()
        encoded_words = to_list_array(
            ids,
            np.searchsorted(
                sizes_to_bounds(self._token_bytes[ids.to_numpy()]), offsets
            ),
        )
        indices = (
            np.where(
                is_word, np.cumsum(is_word), len(encoded_words) + np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays(
            [encoded_words, self._encode_each(fragments.filter(~is_word))]
        ).take(indices)

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        return _to_id_list_array(
            (
                self._encode_quickly(text)
                if len(text) <= MAX_FAST_PATH_CHARS
                else self._encode_plainly(text)
            )
            for text in texts.to_pylist()
        )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, bounds = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        bounds.append(len(ids))
    return to_list_array(np.array(ids, np.uint32), np.array(bounds))


def _is_plain_byte_level(config: dict) -> bool:
    """Check that tokens cover the unmodified text, never cross word boundaries, and merge in token ID order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    alters_text = config["normalizer"] or pre_tokenizer["add_prefix_space"]
    has_unsupported_options = any(
        map(
            model.get,
            ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix"),
        )
    )
    added_tokens_supported = all(
        all("!" <= char <= "~" for char in token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config["added_tokens"]
    )
    merge_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    return (
        added_tokens_supported
        and merge_ids == sorted(set(merge_ids))
        and not alters_text
        and not has_unsupported_options
    )


def _build_tiktoken_encoding(config: dict) -> Encoding:
    remapped_bytes = (byte for byte in range(256) if byte not in VISIBLE_BYTES)
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in added_tokens
    }
    return Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the offsets of the spaces that are guaranteed to follow a non-whitespace character."""
    spaces = np.flatnonzero(data[2:] == SPACE) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    return spaces[
        ((prev_byte > SPACE) & (prev_byte < ASCII_DEL))
        | (
            (lead_byte >= LETTER_LEAD_BYTES.start)
            & (lead_byte < LETTER_LEAD_BYTES.stop)
        )
    ]
