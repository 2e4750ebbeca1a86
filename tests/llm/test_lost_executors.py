"""Check that large-table plans and stage retries do not change any report's results."""

import pytest

from strataweave.llm.execution import SHUFFLE_CLEANUP_SETTING
from strataweave.llm.queries import REPORTS
from strataweave.session import run_concurrently
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    losing_executors,
    settings,
)

REPORTS_BY_NAME = {report.__name__: report for report in REPORTS}


@pytest.fixture(scope="module")
def runs(spark, sample_dir):
    def run_all():
        return run_concurrently(
            spark,
            lambda name: REPORTS_BY_NAME[name](spark, sample_dir).collect(),
            [*REPORTS_BY_NAME],
        )

    with settings(spark, {SHUFFLE_CLEANUP_SETTING: True}):
        baseline = run_all()
        with settings(spark, LARGE_DATA_SETTINGS), losing_executors(spark):
            return baseline, run_all()


@pytest.mark.parametrize("report", REPORTS_BY_NAME)
def test_shuffle_file_loss_does_not_change_results(runs, report):
    baseline, with_executor_loss = runs
    assert baseline[report]
    assert_same_rows(with_executor_loss[report], baseline[report])
