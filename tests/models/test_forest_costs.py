"""Tests for the storage, shuffle and broadcast costs of forests."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.models import forests
from fitloom.models.forests import fit_forest_regressor
from fitloom.models.trees import crowns, subtrees
from fitloom.models.trees.splits import TreeParams
from fitloom.models.trees.walking import split_gains
from fitloom.storage import get_checkpoint_dir
from tests.models.test_forests import table, group_nodes_by_tree
from tests.support import assert_rows


def test_split_gains_across_top_levels_and_subtrees_need_no_join(spark, monkeypatch):
    monkeypatch.setattr(forests, "SUBTREE_VALUES", 2 * 150)
    x = np.random.default_rng(0).random((200, 2))
    nodes = fit_forest_regressor(
        table(spark, x, x.sum(axis=1)), "id", "x", "y", 2
    ).nodes
    expected = np.zeros(2)
    for tree in group_nodes_by_tree(nodes.collect()):
        for node in (node for node in tree.values() if node.left_no):
            children = tree[node.left_no], tree[node.left_no + 1]
            expected[node.feature] += sum(
                child.n_rows * (child.value - node.value) ** 2 for child in children
            )
    gains = split_gains(nodes)
    assert "Join" not in gains._jdf.queryExecution().executedPlan().toString()
    assert_rows(gains.groupBy("feature").sum("gain"), enumerate(expected))


def test_training_does_not_checkpoint_row_copies_per_tree(spark, monkeypatch, out):
    monkeypatch.setattr(forests, "SUBTREE_VALUES", 4 * 1999)
    x = np.random.default_rng(0).random((2000, 4))
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    before = set(checkpoint_dir.rglob("*"))
    train_df = table(spark, x, x[:, 0])
    forest = fit_forest_regressor(
        train_df, "id", "x", "y", 48, min_split_rows=1500, path=out
    )
    assert forest.out_of_bag(train_df, "id", "y").filter("n_trees > 0").count() == 2000
    assert (
        0
        < sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("*")) - before
            if path.is_file()
        )
        < 40 * 48 * 2000
    )


def test_training_rows_are_never_broadcast(spark, monkeypatch):
    broadcast_columns, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_columns.extend(df.columns) or broadcast(df)
    )
    x = np.random.default_rng(0).random((50, 2))
    assert (
        fit_forest_regressor(table(spark, x, x[:, 0]), "id", "x", "y", 2).nodes.count()
        > 50
    )
    assert "features" not in broadcast_columns


def test_low_cardinality_feature_gains_are_computed_per_distinct_value(monkeypatch):
    candidate_counts, gains = [], TreeParams.gains
    monkeypatch.setattr(
        TreeParams,
        "gains",
        lambda *args: candidate_counts.append(len(args[-1])) or gains(*args),
    )
    rooms = np.arange(4000.0) % 4
    params = TreeParams(False, 2, 1, 0)
    rng = np.random.default_rng(0)
    nodes, leaves = subtrees._grow_subtree(
        rooms[None], rooms**2, np.ones(4000), params, rng
    )
    assert (
        nodes["value"][leaves] == pytest.approx(rooms**2) and sum(candidate_counts) < 12
    )


def test_large_node_histogram_includes_only_candidate_features():
    columns = np.random.default_rng(0).integers(0, 2, (41, 100)) * 1.0
    columns[1] = 0
    rows = np.arange(100)
    weights = np.ones(100, np.uint8)
    params = TreeParams(True, 2, 3, 0)
    histogram = crowns._build_histogram(
        columns, list(columns[:-1].astype(int)), 2, rows, weights, np.arange(40), params
    )
    assert histogram.n_features == 4 and histogram.weights.sum() == 400
