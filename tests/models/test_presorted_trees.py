import numpy as np
import pytest

from fitloom.models.forests import fit_forest_regressor
from fitloom.models.trees import subtrees
from fitloom.models.trees.presorted import grow_presorted
from fitloom.models.trees.splits import TreeParams
from tests.models.test_forests import (
    check_splits_and_get_gain_ratio,
    table,
    group_nodes_by_tree,
)


@pytest.mark.parametrize("n_rows", [1, 2, 7, 3000])
@pytest.mark.parametrize("min_split_rows", [2, 20])
def test_presorting_gives_the_same_tree_as_sorting_at_every_level(
    n_rows, min_split_rows
):
    rng = np.random.default_rng(n_rows)
    columns = np.vstack(
        [rng.integers(0, 4, (2, n_rows)), np.ones(n_rows), rng.normal(size=(2, n_rows))]
    )
    columns[:, ::5] = columns[:, :1]
    labels = np.exp(columns[0] + rng.integers(0, 9, n_rows) / 7)
    weights = rng.integers(1, 4, n_rows) * 1.0
    args = columns, labels, weights, TreeParams(False, min_split_rows, len(columns), 0)
    actual, expected = (
        grow(*args, np.random.default_rng(0))
        for grow in (grow_presorted, subtrees._grow_subtree)
    )
    np.testing.assert_equal(actual, expected)


def test_regression_forest_on_all_features_does_not_sort_at_every_level(
    spark, monkeypatch
):
    monkeypatch.setattr(subtrees, "_attempts", None)
    x = np.random.default_rng(0).random((40, 2))
    nodes = fit_forest_regressor(
        table(spark, x, x.sum(axis=1)), "id", "x", "y", 2, keep_draws=True
    ).nodes
    assert check_splits_and_get_gain_ratio(
        group_nodes_by_tree(nodes.collect()), x, x.sum(axis=1)
    ) == pytest.approx(1)


def test_grow_presorted_skips_bounds_checks_on_row_indices():
    modes = []

    class SpyArray(np.ndarray):
        def take(self, indices, axis=None, out=None, mode="raise"):
            modes.append(mode)
            return np.asarray(self).take(indices, axis, out, mode)

    columns = np.random.default_rng(0).random((2, 50))
    weights = np.ones(50)
    params = TreeParams(False, 2, 2, 0)
    arrays = columns, columns.sum(axis=0), weights
    actual = grow_presorted(
        *(array.view(SpyArray) for array in arrays), params, np.random.default_rng(0)
    )
    np.testing.assert_equal(
        actual, subtrees._grow_subtree(*arrays, params, np.random.default_rng(0))
    )
    assert set(modes) == {"wrap"}
