import pytest
from strataweave.operators.census import count_changes
from strataweave.session import create_local_df
from tests.support import assert_same_rows

SCHEMA = "name string, number long"
ROWS = [(None, None), ("a", None), ("a", 0), *(("a", number) for number in range(2000))]
KEYS = ROWS[:200]


def test_totals_include_rows_filtered_out_of_diff(spark):
    before = {"t": create_local_df(spark, [(1,), (2,), (7,), (7,), (8,)], "n int")}
    after = {"t": create_local_df(spark, [(1,), (2,), (7,), (9,)], "n int")}
    counts_df = count_changes(before, after, {"t": lambda df: df.filter("n > 5")})
    assert_same_rows(counts_df, [("t", 5, 2, 1, 4)])
    assert counts_df.dtypes == count_changes(before, after).dtypes
