"""Run the selected tests' jobs concurrently, since each spends most of its time waiting for small Spark stages.

A test declares its job with the ``runs_job`` decorator and receives the result through the ``ran`` fixture.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

MAX_PARALLEL_JOBS = 5


@pytest.fixture(scope="package")
def running_jobs(request, spark, tmp_path_factory):
    def run_job(job, input_dir, output_dir, options):
        writes_output = "output_dir" in inspect.signature(job).parameters
        result = job(
            spark,
            input_dir,
            **options,
            **({"output_dir": output_dir} if writes_output else {}),
        )
        rows = result.collect()
        return SimpleNamespace(
            job=job, folder=input_dir, out=output_dir, columns=result.columns, rows=rows
        )

    pool = ThreadPoolExecutor(MAX_PARALLEL_JOBS)
    futures = {}
    for test in request.session.items:
        if request.node in test.listchain() and (
            marker := test.get_closest_marker("job")
        ):
            options, output_dir = dict(marker.kwargs), str(
                tmp_path_factory.mktemp("job") / "out"
            )
            job, input_dir = options.pop("job"), request.getfixturevalue(
                options.pop("on")
            )
            futures[test] = pool.submit(run_job, job, input_dir, output_dir, options)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def ran(request, running_jobs):
    """Wait for the test's job and return its ``columns``, ``rows``, input path ``folder`` and output path ``out``."""
    return running_jobs.pop(request.node).result()
