"""Test helpers for reading tables without Spark and comparing results."""

import csv
import hashlib
import inspect
import math
import re
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


def runs_job(job, on="tables", **options):
    """Mark a test as checking the result of ``job``, run on the tables from the fixture named by ``on``."""
    return pytest.mark.job(job=job, on=on, **options)


def read_table(data_dir, name, *distinct_on):
    """Read a Parquet table as row objects, optionally deduplicated on the ``distinct_on`` columns."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    if distinct_on:
        rows = {tuple(row[key] for key in distinct_on): row for row in rows}.values()
    return [SimpleNamespace(**row) for row in rows]


def read_csv(directory, sep=","):
    """Read the records from all CSV files in a directory, in filename order."""
    records = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, delimiter=sep)
    return records


def finite(value):
    return value is not None and math.isfinite(value)


def finite_vector(values, width=None):
    return bool(values) and all(map(finite, values)) and width in (None, len(values))


def reference_tokenize(text):
    return re.findall(r"\w+|[^\w\s]+", (text or "").lower())


def reference_fold(group, num_folds):
    return (
        0
        if group is None
        else int.from_bytes(hashlib.md5(str(group).encode()).digest()[:4]) % num_folds
    )


def plain_draw(group):
    return (
        0
        if group is None
        else int(hashlib.md5(str(group).encode()).hexdigest()[8:16], 16) / 2**32
    )


def same(actual, expected, tolerance=1e-9):
    """Compare nested values for equality, allowing floats to differ within ``tolerance``."""
    if isinstance(expected, np.ndarray | np.generic):
        expected = expected.tolist()
    if isinstance(expected, list | tuple) and isinstance(actual, list | tuple):
        return len(actual) == len(expected) and all(
            same(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal, ignoring order. Rows are matched by their non-float, non-array values."""

    def sort_key(row):
        key_values = (
            value
            for value in row
            if not isinstance(value, float | list | np.ndarray | np.floating | None)
        )
        return list(map(str, key_values))

    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=sort_key,
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if not same(actual_row, expected_row, tolerance):
            raise AssertionError(
                f"got    {str(actual_row)[:500]}\nwanted {str(expected_row)[:500]}"
            )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def run_sql(job, data_dir):
    """Run the reference SQL file next to the job's module in DuckDB and return the column names and rows."""
    statement = (
        Path(inspect.getfile(job))
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(spark, job, data_dir):
    columns, expected = run_sql(job, data_dir)
    result = job(spark, data_dir)
    assert result.columns == columns
    assert_rows(result, expected)


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def spark_jobs(spark):
    """Yield a list that is filled on exit with the per-stage task counts of each job this thread ran in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    jobs = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield jobs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(group_id))):
        jobs.append(
            [
                stage.numTasks
                for stage in map(tracker.getStageInfo, job.stageIds)
                if stage
            ]
        )


def fit_reference_logistic(x, labels, penalty=1.0, multinomial=True):
    """Fit logistic regression with Newton's method and return the sorted classes and a probability predictor."""
    classes = sorted(set(labels))
    one_hot = np.array(labels)[:, None] == np.array(classes)
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.append(np.full(x.shape[1], penalty), 0.0)[:, None]
    trainable = np.arange(len(classes)) >= (not multinomial)

    def predict_proba(rows, weights):
        logits = rows @ weights
        exponentials = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exponentials / exponentials.sum(axis=1, keepdims=True)

    def objective(weights):
        return (
            -np.log(predict_proba(design, weights)[one_hot] + 1e-300).sum()
            + (ridge * weights**2).sum() / 2
        )

    def newton_step(p, gradient):
        step = np.zeros_like(gradient)
        residual = gradient.copy()
        direction = residual.copy()
        while (squared_norm := (residual**2).sum()) > 1e-5 * (gradient**2).sum():
            delta = p * (design @ direction)
            hess_vec = (
                design.T @ (delta - p * delta.sum(axis=1, keepdims=True))
                + ridge * direction
            ) * trainable
            step_size = squared_norm / (direction * hess_vec).sum()
            step = step + step_size * direction
            residual = residual - step_size * hess_vec
            direction = residual + (residual**2).sum() / squared_norm * direction
        return step

    weights = np.zeros((design.shape[1], len(classes)))
    for _ in range(100):
        p = predict_proba(design, weights)
        gradient = (design.T @ (p - one_hot) + ridge * weights) * trainable
        step = newton_step(p, gradient)
        if (step * gradient).sum() < 1e-8:
            break
        while objective(weights - step) > objective(weights):
            step /= 2
        weights -= step
    return classes, lambda rows: predict_proba(
        np.column_stack([rows, np.ones(len(rows))]), weights
    )


def pairwise_auc(label_score_pairs):
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    labels, scores = np.array(list(label_score_pairs), float).T
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
