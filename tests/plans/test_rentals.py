import re
import statistics
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fitloom.plans import rentals
from fitloom.plans.rentals.amenities import AMENITY_KEYWORDS
from fitloom.plans.rentals.pricing import FOREST_FEATURES
from tests.models.test_forests import (
    check_splits_and_get_gain_ratio,
    find_leaf,
    group_nodes_by_tree,
)
from tests.support import (
    assert_rows,
    finite,
    finite_vector,
    read_csv,
    read_table,
    run_sql,
    runs_job,
)


def contains(rings, x, y):
    crossings = 0
    for ring in filter(None, rings):
        points = [
            (point["x"], point["y"])
            for point in ring
            if point and None not in point.values()
        ]
        for start, end in pairwise(points + points[:1]):
            if not min(start[1], end[1]) <= y <= max(start[1], end[1]):
                continue
            x1, y1, x2, y2 = map(Fraction, (*start, *end))
            left, right = (
                sorted((x1, x2))
                if y1 == y2
                else [x1 + (Fraction(y) - y1) * (x2 - x1) / (y2 - y1)] * 2
            )
            if left <= x <= right:
                return False
            crossings += (y1 > y) != (y2 > y) and x < left
    return crossings % 2 == 1


def get_room_features(listing):
    return [listing.accommodates, listing.bathrooms, listing.bedrooms, listing.beds]


@pytest.fixture(scope="module")
def listings(tables):
    """Return listings with reference values for neighbourhood, flags, scaled features, tokens and review activity."""
    rows = sorted(read_table(tables, "listings"), key=lambda row: row.listing_id)
    shapes = sorted(
        read_table(tables, "neighbourhoods"), key=lambda shape: shape.shape_no
    )
    scaled = {
        row[0]: row[2] for row in run_sql(rentals.listing_scaled_numbers, tables)[1]
    }
    activity = {
        row[0]: (row[1], row[5])
        for row in run_sql(rentals.listing_review_activity, tables)[1]
    }
    for row in rows:
        has_coords = finite(row.longitude) and finite(row.latitude)
        shape = next(
            (
                shape
                for shape in shapes
                if has_coords and contains(shape.rings, row.longitude, row.latitude)
            ),
            None,
        )
        row.shape_no, row.neighbourhood = (
            (shape.shape_no, shape.neighbourhood) if shape else (None, None)
        )
        row.flags = [
            name
            for name, words in AMENITY_KEYWORDS.items()
            if any(word in (row.amenities or "") for word in words)
        ]
        row.tokens = sorted(
            re.findall(
                r"\w\w+", f"{row.room_type or ''} {row.neighbourhood or ''}".lower()
            )
        )
        row.scaled, (row.frequency, row.days_active) = (
            scaled[row.listing_id],
            activity.get(row.listing_id, (None, None)),
        )
    train = [row for row in rows if row.data_split == "train"]
    counts = Counter(flag for row in train for flag in row.flags)
    for row in rows:
        row.flags = sorted(
            flag for flag in row.flags if 10 * counts[flag] >= len(train)
        )
    return rows


@runs_job(rentals.listing_neighbourhood)
def test_neighbourhoods_match_exact_geometry(ran, listings):
    expected = [(row.listing_id, row.shape_no, row.neighbourhood) for row in listings]
    assert_rows(ran.rows, expected)


@runs_job(rentals.listing_amenity_flags)
def test_rare_amenities_are_dropped(ran, listings):
    assert len(AMENITY_KEYWORDS) == 28
    assert_rows(ran.rows, [(row.listing_id, row.flags) for row in listings])


def test_training_and_scoring_features_share_fitted_state(spark, tables, listings, out):
    train = [row for row in listings if row.data_split == "train"]
    filtered_train = [
        r
        for r in train
        if finite(r.price)
        and r.price
        and r.neighbourhood
        and (r.frequency or 0) > 3
        and r.days_active != 0
    ]

    def get_non_null_values(rows, name):
        return [getattr(row, name) for row in rows if getattr(row, name) is not None]

    def min_max_scale(row, name, impute=False):
        value = (
            statistics.median(get_non_null_values(train, name))
            if impute
            else getattr(row, name)
        )
        low = min(get_non_null_values(filtered_train, name))
        high = max(get_non_null_values(filtered_train, name))
        return 0.0 if value is None else (value - low) / (high - low)

    expected = [
        (
            r.listing_id,
            r.price,
            r.scaled,
            r.flags,
            r.tokens,
            min_max_scale(r, "frequency"),
            min_max_scale(r, "days_active"),
        )
        for r in filtered_train
    ]
    assert_rows(rentals.listing_training_features(spark, tables, out), expected)

    vocabulary = {token for row in train for token in row.tokens}
    expected = [
        (
            row.listing_id,
            row.scaled,
            row.flags,
            [token for token in row.tokens if token in vocabulary],
            min_max_scale(row, "frequency", impute=row.frequency in (1, 2)),
            min_max_scale(row, "days_active", impute=row.days_active == 0),
        )
        for row in listings
        if row.data_split == "test"
    ]
    assert_rows(rentals.listing_scoring_features(spark, tables), expected)
    assert_rows(
        rentals.listing_scoring_features(spark, tables, f"{out}/state"), expected
    )


@runs_job(rentals.feature_medians_approx)
def test_approximate_medians_are_within_rank_tolerance(ran, listings):
    train = [row for row in listings if row.data_split == "train"]
    result = ran.rows
    assert len(result) == 6
    for feature, n, n_missing, median in result:
        values = np.array(
            [getattr(row, feature) for row in train if finite(getattr(row, feature))]
        )
        assert (n, n_missing) == (len(values), len(train) - len(values))
        assert max((values < median).sum(), (values > median).sum()) <= 0.501 * n + 1


@runs_job(rentals.house_price_least_squares)
def test_least_squares_matches_numpy(ran, listings):
    complete = [row for row in listings if finite_vector(get_room_features(row))]
    train = [row for row in complete if row.data_split == "train" and finite(row.price)]
    n_fit = len(train) * 4 // 5
    splits = {
        "fit": train[:n_fit],
        "valid": train[n_fit:],
        "test": [row for row in complete if row.data_split == "test"],
    }
    weights = np.linalg.lstsq(
        [get_room_features(row) for row in splits["fit"]],
        [row.price for row in splits["fit"]],
    )[0]
    expected = []
    for role, rows in splits.items():
        rmse = (
            None
            if role == "test"
            else np.sqrt(
                np.mean(
                    [
                        (get_room_features(row) @ weights - row.price) ** 2
                        for row in rows
                    ]
                )
            )
        )
        expected += [
            (row.listing_id, role, get_room_features(row) @ weights, rmse)
            for row in rows
        ]
    assert_rows(ran.rows, expected)
    assert len(read_csv(f"{ran.out}/predictions")) == len(splits["test"])
    report = {line["role"]: line for line in read_csv(f"{ran.out}/report")}
    assert float(report["fit"]["mean_price"]) == pytest.approx(
        np.mean([row.price for row in splits["fit"]])
    )


@runs_job(rentals.gradient_regression_model)
def test_gradient_regression_matches_numpy_gradient_descent(ran, listings):
    train = [
        row
        for row in listings
        if row.data_split == "train"
        and finite_vector([*get_room_features(row), row.price])
    ]
    x = np.array([[*get_room_features(row), 1] for row in train])
    y = np.array([row.price for row in train])
    weights, steps = np.zeros(5), 0
    while steps < 200:
        update = 0.001 * x.T @ (x @ weights - y) / len(x)
        weights, steps = weights - update, steps + 1
        if np.linalg.norm(update) <= 1e-4:
            break
    expected = [
        (
            r.listing_id,
            r.price,
            (
                [*get_room_features(r), 1] @ weights
                if finite_vector(get_room_features(r))
                else None
            ),
            steps,
        )
        for r in listings
    ]
    assert_rows(ran.rows, expected)


@runs_job(rentals.price_forest_regression, on="large_tables")
def test_regression_forest_beats_mean_baseline_on_held_out_rows(ran):
    result = pd.DataFrame(ran.rows, columns=ran.columns)
    fit, test = (result[result.role == role] for role in ("fit", "test"))
    assert len(test) / len(result) == pytest.approx(0.2, abs=0.03)
    assert (fit.target.min(), fit.target.max()) == (10_000, 110_000)
    assert result.prediction.between(10_000, 110_000).all()
    assert test.role_mape.iloc[0] == pytest.approx(
        100 * (1 - test.prediction / test.target).abs().mean()
    )
    assert (
        test.role_mape.iloc[0]
        < 0.8 * 100 * (1 - fit.target.mean() / test.target).abs().mean()
    )


@runs_job(rentals.listing_price_forest, on="large_tables")
def test_price_class_forest_beats_median_baseline_on_held_out_rows(ran, large_tables):
    rows = sorted(read_table(large_tables, "listings"), key=lambda row: row.listing_id)
    train = [row for row in rows if row.data_split == "train"]
    fit = train[: len(train) * 4 // 5]
    valid = train[len(train) * 4 // 5 :]
    result = {row.listing_id: row for row in ran.rows}
    assert Counter(row.role for row in result.values()) == {
        "valid": len(valid),
        "test": len(rows) - len(train),
    }
    assert {row.predicted_price for row in result.values()} <= {
        row.price for row in fit if row.price
    }
    mape = np.mean(
        [
            abs(1 - result[row.listing_id].predicted_price / row.price)
            for row in valid
            if row.price
        ]
    )
    median = statistics.median(row.price for row in fit if row.price)
    assert result[valid[0].listing_id].valid_mape == pytest.approx(mape)
    assert mape < 0.85 * np.mean(
        [abs(1 - median / row.price) for row in valid if row.price]
    )
    assert {line["role"] for line in read_csv(f"{ran.out}/report")} == {"fit", "valid"}
    assert len(read_csv(f"{ran.out}/predictions")) == len(rows) - len(train)


@runs_job(rentals.price_forest_nodes, trees=20)
def test_node_table_contains_full_trees_and_reproduces_predictions(ran, spark):
    scored = sorted(
        rentals.price_forest_regression(spark, ran.folder, trees=20).collect()
    )
    listings = {row.listing_id: row for row in read_table(ran.folder, "listings")}
    x = np.array(
        [
            [getattr(listings[row.listing_id], name) for name in FOREST_FEATURES]
            for row in scored
        ]
    )
    fit_index_by_id = {
        row.listing_id: i for i, row in enumerate(scored) if row.role == "fit"
    }

    def convert_node(node):
        feature = node.feature and FOREST_FEATURES.index(node.feature)
        sample_indices = node.listing_ids and [
            fit_index_by_id[key] for key in node.listing_ids
        ]
        assert node.right_no == (node.left_no and node.left_no + 1)
        return SimpleNamespace(
            **node.asDict()
            | {"value": node.mean_target, "feature": feature, "drawn": sample_indices}
        )

    trees = group_nodes_by_tree(map(convert_node, ran.rows))
    assert [tree[0].n_rows for tree in trees] == [len(fit_index_by_id)] * 20
    assert check_splits_and_get_gain_ratio(
        trees, x, np.array([row.target for row in scored])
    ) == pytest.approx(1)
    means = [np.mean([find_leaf(tree, point).value for tree in trees]) for point in x]
    assert [row.prediction for row in scored] == pytest.approx(means)


@runs_job(rentals.price_forest_out_of_bag, on="medium_tables", trees=40)
def test_out_of_bag_error_is_closer_to_test_error_than_training_error(ran, spark):
    scored = rentals.price_forest_regression(spark, ran.folder, trees=40).collect()
    assert_rows(
        [row[:2] for row in ran.rows],
        [(row.listing_id, row.target) for row in scored if row.role == "fit"],
    )
    assert np.mean([row.n_trees for row in ran.rows]) == pytest.approx(
        40 / np.e, rel=0.05
    )
    oob_mape = 100 * np.mean([abs(1 - row.prediction / row.target) for row in ran.rows])
    gaps = {row.role: abs(np.log(row.role_mape / oob_mape)) for row in scored}
    assert (
        ran.rows[0].out_of_bag_mape == pytest.approx(oob_mape)
        and gaps["test"] < gaps["fit"]
    )


@runs_job(rentals.price_forest_importances, trees=20)
def test_feature_importances_match_node_table(ran, spark):
    nodes = {
        row[:2]: row
        for row in rentals.price_forest_nodes(spark, ran.folder, trees=20).collect()
    }
    split_counts = Counter(node.feature for node in nodes.values())
    gains = Counter()
    for node in (node for node in nodes.values() if node.feature):
        left, right = (
            nodes[node.tree_no, child_no] for child_no in (node.left_no, node.right_no)
        )
        gains[node.feature] += (
            left.n_rows
            * right.n_rows
            / node.n_rows
            * (left.mean_target - right.mean_target) ** 2
        )
    assert_rows(
        ran.rows,
        [
            (name, split_counts[name], gains[name] / gains.total())
            for name in FOREST_FEATURES
        ],
    )
