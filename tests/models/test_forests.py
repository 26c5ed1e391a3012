from collections import Counter, defaultdict

import numpy as np
import pytest

from fitloom.arrow import create_local_df
from fitloom.models import forests
from fitloom.models.forests import Forest, fit_forest_classifier, fit_forest_regressor
from fitloom.models.trees import crowns, walking
from tests.support import assert_rows

INVALID_FEATURE_VECTORS = [None, [1.0], [1.0, None, 1.0], [1.0, np.nan, 1.0]]


def table(spark, x, y, label_type="double"):
    return create_local_df(
        spark, zip(range(len(x)), x, y), f"id int, x array<double>, y {label_type}"
    )


@pytest.fixture
def points():
    """Return data where a third of the feature vectors are identical and two others differ by one ULP."""
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=300), rng.integers(0, 4, 300), np.ones(300)])
    x[::3], x[1], x[2] = x[0], [1.0, 0, 1], [np.nextafter(1, 2), 0, 1]
    return x, np.sin(2 * x[:, 0]) + x[:, 1] + rng.normal(size=300) / 4


def group_nodes_by_tree(nodes):
    trees = defaultdict(dict)
    for node in nodes:
        assert trees[node.tree_no].setdefault(node.node_no, node) is node
    return list(trees.values())


def find_leaf(tree, point):
    node = tree[0]
    while node.left_no is not None:
        node = tree[node.left_no + int(point[node.feature] > node.threshold)]
    return node


def squared_error(labels):
    return labels.var() * len(labels)


def gini(labels):
    return len(labels) - (np.unique_counts(labels).counts ** 2).sum() / len(labels)


def check_splits_and_get_gain_ratio(
    trees, x, y, impurity=squared_error, min_split_rows=2
):
    """Validate each node against its bootstrap samples and return the ratio of actual to optimal split gain."""
    gains = np.zeros(2)

    def compute_gain(samples, left_mask):
        return (
            impurity(y[samples])
            - impurity(y[samples[left_mask]])
            - impurity(y[samples[~left_mask]])
        )

    for tree in trees:
        queue = [
            (
                0,
                np.array(
                    sorted(key for node in tree.values() for key in node.drawn or [])
                ),
            )
        ]
        for node_no, samples in queue:
            node, node_x = tree[node_no], x[samples]
            majority_class = min(
                set(y[samples]), key=lambda label: (-(y[samples] == label).sum(), label)
            )
            assert node.n_rows == len(samples)
            assert node.value == pytest.approx(
                majority_class if impurity is gini else y[samples].mean()
            )
            is_leaf = (
                len(samples) < min_split_rows
                or len(set(y[samples])) == 1
                or (node_x == node_x[0]).all()
            )
            assert (node.left_no is None) == is_leaf and node.drawn == (
                samples.tolist() if is_leaf else None
            )
            if not is_leaf:
                left_mask = node_x[:, node.feature] <= node.threshold
                best_gain = max(
                    compute_gain(samples, column <= value)
                    for column in node_x.T
                    for value in np.unique(column)[:-1]
                )
                gains += compute_gain(samples, left_mask), best_gain
                queue += [
                    (node.left_no, samples[left_mask]),
                    (node.left_no + 1, samples[~left_mask]),
                ]
        assert len(queue) == len(tree)
    return gains[0] / gains[1]


@pytest.mark.parametrize("classify", [False, True])
@pytest.mark.parametrize("with_crowns", [False, True])
def test_trees_are_fully_grown_and_match_reference_traversal(
    spark, monkeypatch, out, points, classify, with_crowns
):
    if with_crowns:
        monkeypatch.setattr(forests, "SUBTREE_VALUES", 3 * 80)
        monkeypatch.setattr(walking, "VALUES_PER_TASK", 200)
        monkeypatch.setattr(walking, "NODES_PER_TASK", 10)
    x, y = points
    if classify:
        y = np.digitize(y, [0.5, 1.5, 2.5])
        train_df = table(spark, x, ["abcd"[label] for label in y], "string")
        fit_forest_classifier(
            train_df, "id", "x", "y", 3, 5, tried_features=2, keep_draws=True
        ).save(out)
    else:
        fit_forest_regressor(
            table(spark, x, y), "id", "x", "y", 3, keep_draws=True
        ).save(out)
    forest = Forest.load(out)
    trees = group_nodes_by_tree(forest.nodes.collect())
    assert [tree[0].n_rows for tree in trees] == [300] * 3
    assert any(node.part for node in trees[0].values()) == with_crowns
    gain_ratio = (
        check_splits_and_get_gain_ratio(trees, x, y, gini, 5)
        if classify
        else check_splits_and_get_gain_ratio(trees, x, y)
    )
    assert gain_ratio > (0.98 if with_crowns else 1 - 1e-6)

    def predict(point):
        values = [find_leaf(tree, point).value for tree in trees]
        return (
            "abcd"[int(max(sorted(values), key=values.count))]
            if classify
            else np.mean(values)
        )

    test_x = [*x, *(x + 0.5), *INVALID_FEATURE_VECTORS]
    predictions_df = forest.transform(
        table(spark, test_x, [None] * len(test_x))
    ).select("id", "prediction")
    assert_rows(
        predictions_df,
        enumerate(
            [*map(predict, test_x[:600]), *[None] * len(INVALID_FEATURE_VECTORS)]
        ),
    )


def test_large_node_is_split_even_if_all_rows_share_the_same_bins(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(forests, "SUBTREE_VALUES", 14)
    monkeypatch.setattr(crowns, "EDGE_ROWS", 1)
    x = np.arange(30.0)[:, None]
    nodes = fit_forest_regressor(
        table(spark, x, x[:, 0]), "id", "x", "y", 1, keep_draws=True
    ).nodes
    assert (
        check_splits_and_get_gain_ratio(
            group_nodes_by_tree(nodes.collect()), x, x[:, 0]
        )
        > 0.5
    )


def test_trees_scale_with_row_count_and_are_independent_of_partitioning(spark):
    x = np.random.default_rng(0).random((4000, 2))

    def fit_nodes(n_rows, n_partitions):
        train_df = table(
            spark,
            [*x[:n_rows], [1.0, np.nan], [1.0, 1.0]],
            [*x[:n_rows].sum(axis=1), 1.0, None],
        )
        forest = fit_forest_regressor(
            train_df.repartition(n_partitions), "id", "x", "y", 2, keep_draws=True
        )
        return sorted(forest.nodes.collect())

    small_forest = fit_nodes(400, 2)
    large_forest = fit_nodes(4000, 3)
    assert len(large_forest) / len(small_forest) == pytest.approx(
        10, rel=0.05
    ) and large_forest == fit_nodes(4000, 7)
    draw_frequencies = Counter(
        Counter(
            (node.tree_no, key) for node in large_forest for key in node.drawn or []
        ).values()
    )
    assert [draw_frequencies[n] / 8000 for n in (1, 2, 3)] == pytest.approx(
        np.exp(-1) / np.array([1, 2, 6]), abs=0.015
    )


@pytest.mark.parametrize("classify", [False, True])
def test_out_of_bag_predictions_use_only_trees_that_did_not_sample_the_row(
    spark, monkeypatch, out, points, classify
):
    x, y = points
    if classify:
        y = y.round()
    else:
        monkeypatch.setattr(forests, "SUBTREE_VALUES", 3 * 299)
    train_df = table(spark, [*x, x[0], None], [*y, None, 1.0])
    fit = fit_forest_classifier if classify else fit_forest_regressor
    fit(train_df, "id", "x", "y", 3, seed=7, keep_draws=True).save(out)
    forest = Forest.load(out)
    trees = group_nodes_by_tree(forest.nodes.collect())
    bags = [
        {key for node in tree.values() for key in node.drawn or []} for tree in trees
    ]

    def predict_out_of_bag(key):
        if not (
            values := [
                find_leaf(tree, x[key]).value
                for tree, bag in zip(trees, bags)
                if key not in bag
            ]
        ):
            return key, None, 0
        majority_class = int(max(sorted(values), key=values.count))
        return (
            key,
            np.unique(y)[majority_class] if classify else np.mean(values),
            len(values),
        )

    expected = [*map(predict_out_of_bag, range(300)), (300, None, 0), (301, None, 0)]
    assert {n_trees for *_, n_trees in expected[:300]} == {0, 1, 2, 3}
    assert_rows(
        forest.out_of_bag(train_df.repartition(3), "id", "y").drop("x", "y"), expected
    )
    with pytest.raises(ValueError, match="300 rows"):
        forest.out_of_bag(train_df.filter("id > 0"), "id", "y")


def test_importances_match_squared_error_reduction_per_feature(spark, points):
    x, y = points
    forest = fit_forest_regressor(
        table(spark, x, y), "id", "x", "y", 3, keep_draws=True
    )
    split_counts, gains = Counter(), np.zeros(3)

    def collect_samples(tree, node_no):
        if (node := tree[node_no]).left_no is None:
            return node.drawn
        left, right = (collect_samples(tree, node.left_no + side) for side in (0, 1))
        split_counts[node.feature] += 1
        gains[node.feature] += (
            squared_error(y[left + right])
            - squared_error(y[left])
            - squared_error(y[right])
        )
        return left + right

    assert [
        len(collect_samples(tree, 0))
        for tree in group_nodes_by_tree(forest.nodes.collect())
    ] == [300] * 3 and not split_counts[2]
    assert_rows(
        forest.importances(),
        [(i, split_counts[i], gain / gains.sum()) for i, gain in enumerate(gains)],
    )


def test_importances_are_empty_without_training_rows(spark):
    assert (
        fit_forest_regressor(table(spark, [], []), "id", "x", "y", 2)
        .importances()
        .collect()
        == []
    )
