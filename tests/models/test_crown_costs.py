"""Tests for the shuffle cost of splitting large nodes in a forest."""

import numpy as np
import pytest

from fitloom.models import forests
from fitloom.models.forests import fit_forest_classifier, fit_forest_regressor
from fitloom.models.trees import bags, crowns
from fitloom.models.trees.splits import TreeParams
from tests.models.test_forests import table
from tests.support import assert_rows


@pytest.mark.parametrize("fit", [fit_forest_classifier, fit_forest_regressor])
def test_smaller_blocks_keep_histogram_shuffle_bounded_and_trees_unchanged(
    spark, monkeypatch, fit
):
    cores = spark.sparkContext.defaultParallelism
    shuffle_counts = []
    deliver = crowns.deliver
    x = np.random.default_rng(0).random((200 * cores, 2))
    train_df = table(spark, x, (4 * x.sum(axis=1)).round())
    monkeypatch.setattr(forests, "SUBTREE_VALUES", 2 * len(x) - 2)
    monkeypatch.setattr(
        crowns,
        "deliver",
        lambda df, n: shuffle_counts.append(df.count()) or deliver(df, n),
    )
    expected = fit(train_df, "id", "x", "y", 2, len(x) // 4).nodes.collect()
    monkeypatch.setattr(bags, "MAX_BLOCK_ROWS", 40)
    assert_rows(fit(train_df, "id", "x", "y", 2, len(x) // 4).nodes, expected)
    assert shuffle_counts == [2, 2 * cores]


@pytest.mark.parametrize("classify", [False, True])
@pytest.mark.parametrize("held_bytes, n_lots", [(2**20, 1), (0, 11)])
def test_merged_histograms_match_full_histogram_at_any_memory_limit(
    monkeypatch, classify, held_bytes, n_lots
):
    monkeypatch.setattr(crowns, "HELD_BYTES", held_bytes)
    columns = np.random.default_rng(0).integers(0, 6, (5, 3000)) * 1.0
    columns[0, :300], columns[-1] = 0, columns[-1] // 3
    bins = list(columns[:-1].astype(int) // 2)
    order = np.arange(4)
    params = TreeParams(classify, 2, 2, 0)

    def build_histogram(rows):
        return crowns._build_histogram(
            columns, bins, 3, rows, np.full(len(rows), 2, np.uint8), order, params
        )

    batches = list(
        crowns._merge_histograms_by_address(
            (7, build_histogram(rows)) for rows in np.split(np.arange(3000), 10)
        )
    )
    actual = crowns._merged((batch[7] for batch in batches if batch), 3, order, params)
    np.testing.assert_equal(
        actual,
        crowns._merged(iter([build_histogram(np.arange(3000))]), 3, order, params),
    )
    assert len(batches) == n_lots
