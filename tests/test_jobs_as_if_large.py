"""Compare jobs with their reference SQL, using the plans for tables too large to broadcast."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from strataweave.operators.skew import HotKeys
from tests.sql_pairs import SQL_BY_JOB
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    physical_plan,
    settings,
)


@pytest.fixture(scope="module")
def comparisons(request, spark, hostile_dir):
    """Run the selected jobs concurrently, failing any whose hot key sample shuffles or joins."""
    tests = [item for item in request.session.items if item.module is request.module]
    find_hot_keys = HotKeys.of

    def find_hot_keys_with_plan_check(df, columns):
        assert not re.search(
            "Exchange|Join", physical_plan(df)
        ), f"costly sample of {columns}"
        return find_hot_keys(df, columns)

    def compare_with_sql(job):
        assert_matches_sql(job(spark, hostile_dir), hostile_dir, SQL_BY_JOB[job])

    spark_conf = LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": 3}
    with settings(spark, spark_conf), patch.object(
        HotKeys, "of", find_hot_keys_with_plan_check
    ):
        pool = ThreadPoolExecutor(4)
        jobs = [test.callspec.params["job"] for test in tests]
        yield {job: pool.submit(compare_with_sql, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_salting_hot_keys_preserves_results(comparisons, job):
    comparisons[job].result()
