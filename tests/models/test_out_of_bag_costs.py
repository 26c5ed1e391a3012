import numpy as np

from fitloom.models import forests
from fitloom.models.trees import walking
from fitloom.parcels import opened
from tests.models.test_forests import table


def test_rows_are_shuffled_only_to_their_out_of_bag_trees(spark, monkeypatch):
    monkeypatch.setattr(forests, "SUBTREE_VALUES", 2 * 199)
    monkeypatch.setattr(walking, "VALUES_PER_TASK", 3 * 64)
    inputs, repack = {}, walking.repack
    monkeypatch.setattr(
        walking,
        "repack",
        lambda df, func: repack(inputs.setdefault(func.__name__, df), func),
    )
    x = np.random.default_rng(0).random((200, 2))
    train_df = table(spark, x, x[:, 0])
    forest = forests.fit_forest_regressor(train_df, "id", "x", "y", 3, keep_draws=True)
    in_bag_pairs = {
        (node.tree_no, key)
        for node in forest.nodes.collect()
        for key in node.drawn or []
    }
    n_votes = sum(
        row.n_trees for row in forest.out_of_bag(train_df, "id", "y").collect()
    )
    n_shuffled = sum(
        len(opened(block.content)[1])
        for block in inputs["visit"].filter("turn = 0").collect()
    )
    assert n_shuffled == n_votes == 3 * 200 - len(in_bag_pairs)
