"""Compare every job that has a SQL equivalent with its reference query on each test dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.sql_pairs import SQL_BY_JOB
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs concurrently, since each is mostly idle on small tables."""
    tests = [item for item in request.session.items if item.module is request.module]
    jobs = [test.callspec.params["job"] for test in tests]

    def compare_with_sql(job):
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])

    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare_with_sql, job) for job in dict.fromkeys(jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
