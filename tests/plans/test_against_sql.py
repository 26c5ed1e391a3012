"""Check that every job with a companion SQL file returns the same result as that query."""

from pathlib import Path

import pytest

from fitloom import plans
from fitloom.cli import discover_jobs
from tests.support import assert_rows, run_sql, runs_job

SQL_JOB_NAMES = sorted(
    file.stem for file in Path(plans.__file__).parent.glob("*/*.sql")
)


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=runs_job(discover_jobs()[name]))
        for name in SQL_JOB_NAMES
    ],
)
def test_job_matches_reference_sql(ran, name):
    columns, expected = run_sql(ran.job, ran.folder)
    assert expected, f"The tables give {name} nothing to do."
    assert ran.columns == columns
    assert_rows(ran.rows, expected)
