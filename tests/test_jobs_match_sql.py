"""Compare every job that has a reference SQL query with the result of that query in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens.catalog import JOB_MODULES, JOBS, discover_jobs
from tests.checks import assert_same_rows, run_sql

STATEMENTS = {
    name: statement
    for module in JOB_MODULES
    if importlib.util.find_spec(f"{module.__name__}_sql")
    for name in discover_jobs(module)
    if (
        statement := getattr(
            importlib.import_module(f"{module.__name__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected jobs concurrently with AQE partition coalescing disabled and yield their futures by name."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    module_tests = (test for test in request.session.items if test.path == request.path)
    job_names = dict.fromkeys(test.callspec.params["name"] for test in module_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(session, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected)
