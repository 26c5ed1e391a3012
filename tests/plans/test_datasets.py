import math
from collections import Counter
from datetime import datetime

import numpy as np

from fitloom.plans import datasets
from fitloom.plans.datasets.moments import MonthlyPriceSummaries
from tests.support import assert_rows, read_table, runs_job


def read_review_ids(input_dir):
    return sorted({row.review_id for row in read_table(input_dir, "listing_reviews")})


@runs_job(datasets.random_split, on="medium_tables")
def test_random_split_matches_requested_fractions(ran, medium_tables):
    rows = ran.rows
    assert sorted(row.review_id for row in rows) == read_review_ids(medium_tables)
    sizes = Counter(row.data_split for row in rows)
    n = len(rows)
    for name, fraction in {"train": 0.8, "valid": 0.15, "test": 0.05}.items():
        assert abs(sizes[name] - n * fraction) < 4 * math.sqrt(
            n * fraction * (1 - fraction)
        )


@runs_job(datasets.undersample_majority, on="medium_tables")
def test_only_majority_class_is_undersampled(ran, medium_tables):
    train = {
        (row.room_type, row.listing_id)
        for row in read_table(medium_tables, "listings")
        if row.data_split == "train"
    }
    sizes = Counter(room_type for room_type, _ in train if room_type is not None)
    rows = sorted(ran.rows)
    sizes[sizes.most_common(1)[0][0]] = min(sizes.values())
    assert [row[:2] for row in rows] == [
        (label, i + 1) for label in sorted(sizes) for i in range(sizes[label])
    ]
    sampled = [(row.room_type, row.listing_id) for row in rows]
    assert sampled == sorted(set(sampled) & train)


@runs_job(datasets.shuffled_minibatches, on="medium_tables")
def test_minibatches_contain_each_review_once_in_random_order(ran, medium_tables):
    rows = sorted(ran.rows)
    assert [row[:2] for row in rows] == [divmod(i, 64) for i in range(len(rows))]
    ids = [row.review_id for row in rows]
    assert sorted(ids) == read_review_ids(medium_tables)
    assert abs(np.corrcoef(np.argsort(ids), np.arange(len(ids)))[0, 1]) < 4 / math.sqrt(
        len(ids)
    )


@runs_job(datasets.synthetic_regression_rows, on="medium_tables")
def test_synthetic_rows_follow_linear_model(ran, medium_tables):
    rows = np.array(ran.rows)
    x = rows[:, 1:4]
    noise = rows[:, 4] - rows[:, 1:4] @ [1.5, 0.3, -0.7]
    sqrt_n = math.sqrt(len(rows))
    assert len(rows) == len(read_table(medium_tables, "orders"))
    assert (
        0 <= x.min()
        and x.max() < 1
        and 0 <= noise.min()
        and 0.00099 < noise.max() < 0.001
    )
    assert np.abs(x.mean(axis=0) - 0.5).max() < 1.5 / sqrt_n
    assert np.abs(x.var(axis=0) - 1 / 12).max() < 0.5 / sqrt_n
    assert np.abs(np.corrcoef([*x.T, noise]) - np.eye(4)).max() < 4 / sqrt_n


def test_reloading_month_overwrites_only_that_month(spark, out):
    def create_line_items(*rows):
        records = [
            (price, None, month and datetime(2020, month, 9)) for month, price in rows
        ]
        return spark.createDataFrame(
            records,
            "l_extendedprice double, l_returnflag string, l_shipdate timestamp_ntz",
        )

    summaries = MonthlyPriceSummaries(spark, out)
    summaries.load(create_line_items((1, 5.0), (1, 7.0), (2, 1e9 + 1), (None, 3.0)))
    summaries.load(create_line_items((1, 1e9 + 2), (None, 1e9 + 3), (None, 1e9 + 6)))
    assert_rows(summaries.totals(), [(None, 3, 4, 1e9 + 3, 3.5)])
