"""Every job with a SQL definition must match the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import basketry
from basketry.definitions import all_jobs, get_sql_definition
from tests.support import assert_table_equal, run_sql

JOBS_WITH_SQL = [job for job in all_jobs().values() if get_sql_definition(job)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the selected jobs concurrently ahead of their tests, since jobs on tiny inputs mostly wait."""

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
def test_job_matches_sql_definition(request, results, job, data):
    expected = run_sql(request.getfixturevalue(data), get_sql_definition(job))
    assert_table_equal(results[job, data].result(), expected)
