import random
import textwrap

import numpy as np
import pyarrow as pa

from fitloom.llm.gear_chunks import (
    GEAR_TABLE,
    find_chunk_bounds,
    gear_hashes,
    split_words,
)
from fitloom.llm.substring_dedup import remove_repeated_passages
from fitloom.llm.text_arrays import Texts
from tests.llm.support import EDGE_CASE_TEXTS, documents, words


def split_into_chunks(*texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    bounds = find_chunk_bounds(batch, word_spans := split_words(batch), 3)
    spans = zip(word_spans.starts[bounds[:-1]], word_spans.ends[bounds[1:] - 1])
    return [batch.data[start:end].tobytes().decode() for start, end in spans]


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        )
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_all_words_and_insertion_changes_only_nearby_chunks():
    rng = random.Random(0)
    original = words(rng, 2000)
    before = split_into_chunks(" ".join(original))
    assert " ".join(before).split() == original and 6 < len(original) / len(before) < 8
    for position in (0, 777, 2000):
        after = split_into_chunks(
            " ".join([*original[:position], "an insertion", *original[position:]])
        )
        assert len(set(before) - set(after)) <= 3


def test_periodic_text_splits_into_identical_chunks():
    assert len(set(split_into_chunks("again and " * 500)[1:-1])) == 1


def test_chunks_are_independent_of_batching():
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(" ".join(words(rng, size)) for size in range(40))]
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_removes_only_later_occurrences_of_long_passages(spark, many_tasks):
    rng = random.Random(0)

    def unique_text(n_words=30):
        return " ".join(words(rng, n_words, "é"))

    passages = [" ".join(words(rng, 55, "shared")) for _ in range(60)]
    line = unique_text()
    phrase = " ".join(words(rng, 20))
    long_text = unique_text(400_000)
    ideographs = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(80))
    originals = [
        f"{unique_text()} {passage} {unique_text()}"
        for passage in (*passages, ideographs)
    ] + [line, long_text]
    unchanged = [
        *originals,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{unique_text()} {phrase}\n{unique_text()}" for _ in range(20)),
    ]
    repeated_passages = [*passages, *[passages[0]] * 60, ideographs]
    texts_with_repeats = [
        f"{unique_text(i)} {passage} {unique_text()}"
        for i, passage in enumerate(repeated_passages)
    ]
    dup_line = unique_text()
    expected_by_text = {
        f"above\n{line}\nbelow": "above\n\nbelow",
        f"{dup_line}\nc\n{dup_line}": f"{dup_line}\nc\n",
        long_text: "",
    }
    texts = [*unchanged, *texts_with_repeats, *expected_by_text]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, line)])
    null_id_row, *rows = remove_repeated_passages(docs).orderBy("doc_id").collect()

    assert null_id_row == (None, line, 0, 0, [])
    assert [row.text for row in rows[: len(unchanged)]] == [
        text or "" for text in unchanged
    ]
    assert [row.text for row in rows[-len(expected_by_text) :]] == list(
        expected_by_text.values()
    )
    for row, text in zip(rows[len(unchanged) :], texts_with_repeats):
        ((start, end),) = row.removed_spans
        removed = text.encode()[start:end].decode()
        assert "é" not in removed and row.text == text.replace(removed, "")
        assert row.n_removed_words >= 24 and row.n_removed_chars == len(removed)


def test_removes_only_words_in_previously_seen_ngrams(spark, nothing_is_small):
    rng = random.Random(0)
    passage = " ".join(words(rng, 400))
    lines = [" ".join(words(rng, 9)) for _ in range(12)]
    numbers = "\n".join(str(rng.randrange(100)) for _ in range(2000))
    texts = [
        passage,
        textwrap.fill(passage, 72),
        numbers,
        *("\n".join(rng.choices(lines, k=30)) for _ in range(20)),
    ]
    rows = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    )
    seen = set()
    assert [row.text for row in rows[:3]] == [passage, "", numbers] and any(
        row.removed_spans for row in rows[3:]
    )
    for row, text in zip(rows, texts):
        tokens, repeated_indices = text.split(), set()
        for i in range(len(tokens) - 23):
            repeated_indices.update(
                range(i, i + 24) if tuple(tokens[i : i + 24]) in seen else ()
            )
            seen.add(tuple(tokens[i : i + 24]))
        ranges = (
            range(len(text[:start].split()), len(text[:end].split()))
            for start, end in row.removed_spans
        )
        assert set().union(*ranges) == repeated_indices and row.n_removed_words == len(
            repeated_indices
        )
