import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.components import connected_components
from fitloom.llm.jaccard import drop_near_duplicates, find_near_duplicates, verification
from fitloom.llm.jaccard.probing import allocate_probes
from fitloom.llm.jaccard.segments import JaccardSimilarity
from fitloom.llm.jaccard.shingles import hashed_shingles, numbered_shingles
from tests.llm.support import EDGE_CASE_TEXTS, documents, words
from tests.support import assert_rows


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(texts, threshold, width):
    shingle_sets = [shingles(text, width) for text in texts]
    neighbours = defaultdict(list)
    roots = {}
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets):
            if (
                i != j
                and left
                and (n := len(left & right)) >= threshold * (len(left) + len(right) - n)
            ):
                neighbours[i].append(j)
    for root in range(len(shingle_sets)):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return [
        (i, len(shingle_set), roots[i], len(neighbours[i]))
        for i, shingle_set in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def make_adversarial_corpus():
    """Build a corpus of hard cases for near-duplicate detection.

    Includes near-threshold variants of short to very long texts, exact threshold ties across band boundaries,
    a chain of overlapping texts, a dense cluster and shared boilerplate.
    """
    rng = random.Random(0)
    texts = []
    for size in (2, 6, 9, 13, 20, 37, 68, 130, 260, 520, 30_000):
        original = words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, size // 25 + 1))
            for _ in range(8 if size < 1000 else 3)
        ]
    for n_shingles in (4, 12, 20, 36, 40, 68, 136):
        original = words(rng, n_shingles + 4)
        texts += [
            original,
            original[: n_shingles * 3 // 4 + 4],
            original[n_shingles // 4 + 1 :],
        ]
    chain_words = words(rng, 400)
    cluster_words = words(rng, 90)
    boilerplate = words(rng, 40)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    texts += [
        apply_random_edits(rng, cluster_words, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [boilerplate + words(rng, rng.randint(0, 14)) for _ in range(60)]
    corpus = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\t",
        "É",
        "é",
        "a b " * 9,
        "b a " * 9,
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    ("threshold", "width", "mode"),
    [("3/4", 5, "nothing_is_small"), ("2/5", 2, "spark")],
)
def test_links_and_components_match_brute_force(spark, request, threshold, width, mode):
    request.getfixturevalue(mode)
    texts = make_adversarial_corpus()
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    result_df = find_near_duplicates(
        docs, float(Fraction(threshold)), width, cell_documents=40
    )
    null_id_row = (None, len(shingles(texts[1], width)), None, 0)
    assert_rows(
        result_df,
        [*brute_force_clusters(texts, Fraction(threshold), width), null_id_row],
    )


def test_large_dense_cluster_is_linked_and_counted_without_cell_comparisons(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(verification, "link_cells", fail_if_called)
    rng = random.Random(0)
    original = words(rng, 132)
    texts = [" ".join(apply_random_edits(rng, original, 1)) for _ in range(3000)]
    rows = find_near_duplicates(
        documents(spark, enumerate(texts)), cell_documents=100
    ).collect()
    assert len(rows) == 3000 and {row[2:] for row in rows} == {(0, 2999)}


def test_tile_count_is_linear_for_pages_sharing_a_template(spark, monkeypatch):
    n_tiles = spark.sparkContext.accumulator(0)
    link_cells = verification.link_cells

    def link_cells_spy(*tile):
        n_tiles.add(1)
        return link_cells(*tile)

    monkeypatch.setattr(verification, "link_cells", link_cells_spy)
    rng = random.Random(0)
    template = words(rng, 164)
    texts = [" ".join(template + words(rng, 36)) for _ in range(2000)]
    texts += [f"{texts[5]} more"]
    linked_df = find_near_duplicates(
        documents(spark, enumerate(texts)), cell_documents=40
    ).filter("n_links > 0")
    assert_rows(linked_df, [(5, 196, 5, 1), (2000, 197, 5, 1)])
    # An all-pairs comparison of the 50 cells would take 1,275 tiles in each of two bands.
    assert n_tiles.value < 150


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = " ".join(words(random.Random(0), 50))
    docs = documents(
        spark,
        [
            (-7, text),
            (-7, text),
            (2, f"{text} more"),
            (3, None),
            (4, None),
            (None, text),
        ],
    )
    assert_rows(
        drop_near_duplicates(docs), docs.filter("NOT doc_id <=> 2").distinct().collect()
    )


@settings(database=None, deadline=None)
@given(st.lists(st.text("abB \n", max_size=40), max_size=5), st.integers(1, 5))
def test_hashed_and_numbered_shingles_preserve_intersection_sizes(texts, width):
    expected = [shingles(text, width) for text in texts]
    for shingle_fn in (hashed_shingles, numbered_shingles):
        values, offsets = shingle_fn(pa.array(texts, pa.string()), width)
        actual = [
            set(values[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
        ]
        assert [len(a & b) for a in actual for b in actual] == [
            len(a & b) for a in expected for b in expected
        ]
        assert len(values) == sum(map(len, expected))


def test_probe_allocation_prefers_zero_cost_neighbourhood_to_long_posting_list():
    equal_costs = np.array([0, 900, 0, 5, 1, 1])
    near_costs = np.array([0, 0, 70, 0, 1, 1])
    assert allocate_probes(
        equal_costs, near_costs, np.array([0, 4, 6]), np.array([4, 1])
    ).tolist() == [2, 0, 1, 1, 1, 0]


@pytest.mark.parametrize("threshold", ["1/10", "1/2", "3/4", "1"])
def test_required_probes_never_exceed_segment_count(threshold):
    texts = pa.array([" ".join(map(str, range(size))) for size in range(300)])
    band_entries = JaccardSimilarity(Fraction(threshold), 1).cut(
        hashed_shingles(texts, 1)
    )
    assert (
        band_entries.demand <= np.diff(band_entries.bounds)
    ).all() and band_entries.at_home.sum() == 299


def test_components_of_shuffled_chain_and_star_centred_on_largest_id(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 400), 999)
    ]
    assert_rows(connected_components(spark.createDataFrame(edges)), expected)
