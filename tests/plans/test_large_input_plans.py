"""Test shuffle and job counts when input tables are too large to be repartitioned across cores up front."""

import re

import pytest

from fitloom.plans import plates, rentals, translation
from fitloom.sources import tables as table_sources
from tests.support import spark_jobs


@pytest.fixture(autouse=True)
def nothing_is_spread(monkeypatch):
    monkeypatch.setattr(table_sources, "MAX_SPLITS_TO_SPREAD", -1)


def get_shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#", line)
        for line in plan.splitlines()
        if " Exchange " in line
    ]


def test_bleu_shuffles_only_for_final_aggregation(spark, tables):
    assert get_shuffle_keys(translation.translation_bleu(spark, tables)) == [
        ["data_split"]
    ]


def test_masks_are_rasterised_without_shuffle(spark, tables):
    assert get_shuffle_keys(plates.plate_masks(spark, tables)) == []


def test_training_features_job_count_is_bounded(spark, medium_tables):
    with spark_jobs(spark) as jobs:
        rentals.listing_training_features(spark, medium_tables).collect()
    assert 10 < len(jobs) <= 27
