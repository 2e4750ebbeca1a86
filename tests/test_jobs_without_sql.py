"""Compare the results of small-table and large-table plans for jobs with no SQL equivalent."""

import pytest

from strataweave.jobs import all_jobs
from strataweave.session import run_concurrently
from tests.sql_pairs import SQL_BY_JOB
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, settings

JOBS = {name: job for name, job in all_jobs().items() if job not in SQL_BY_JOB}
# Sampling and model fitting depend on row order, so only these jobs' first (key) column is stable.
ORDER_DEPENDENT_JOBS = (
    "predict_title_ratings",
    "recommend_apps",
    "trial_run_on_sample",
)


@pytest.fixture(scope="module")
def runs(spark, hostile_dir):
    def run_all_jobs():
        return run_concurrently(
            spark, lambda name: JOBS[name](spark, hostile_dir).collect(), [*JOBS]
        )

    small_plan_results = run_all_jobs()
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": 3}):
        return small_plan_results, run_all_jobs()


@pytest.mark.parametrize("job", JOBS)
def test_salting_hot_keys_preserves_results(runs, job):
    columns = slice(1 if job in ORDER_DEPENDENT_JOBS else None)
    small_plan_rows, large_plan_rows = (
        [row[columns] for row in run[job]] for run in runs
    )
    assert_same_rows(large_plan_rows, small_plan_rows)
