"""Test physical plan structure and cleanup of intermediate tables."""

import re
from pathlib import Path

import pytest

from strataweave.plans import appstore, films, listings, products, regional
from strataweave.plans.films.refine import refine_stored
from strataweave.plans.films.splits import split_lists
from strataweave.sinks.scratch import get_checkpoint_dir
from strataweave.sources.tables import read_table
from tests.sql_pairs import SQL_BY_JOB
from tests.support import assert_same_rows, physical_plan, write_tables

READ_ONLY_JOBS = [job for job in SQL_BY_JOB if "output_dir" not in job.__annotations__]


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, hostile_dir, job):
    plan = physical_plan(job(spark, hostile_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)


def test_split_lists_does_not_shuffle(spark, sample_dir):
    for df in split_lists(refine_stored(spark, sample_dir)).values():
        assert "Exchange" not in physical_plan(df)


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (films.titles_of_year, "EqualTo(start_year,2018)", "genres"),
        (
            products.products_modified_since,
            "GreaterThanOrEqual(last_modified_t",
            "brands",
        ),
        (products.products_by_place_and_store, "EqualNullSafe(stores", "packaging"),
        (listings.host_cheapest_listings, "IsNotNull(host_id)", "reviews"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, job, pushed, unread
):
    scan = physical_plan(job(spark, sample_dir)).split("PushedFilters")[1]
    assert pushed in scan and unread not in scan


def test_clustered_tables_preserve_all_rows_and_join_without_shuffle(
    spark, as_if_large, tmp_path, warehouse
):
    input_dir = write_tables(
        tmp_path,
        apps=[{"id": str(number), "rating": 5.0} for number in range(100)],
        app_reviews=[
            {"row_no": n, "app_id": str(n % 120), "author": "Ana"} for n in range(600)
        ],
    )
    result_df = appstore.clustered_review_lookup(
        spark, input_dir, warehouse.location, author="Ana"
    )
    assert "Exchange" not in physical_plan(result_df) and result_df.count() == 500
    reviews_df = spark.table(f"{warehouse.database('lookup')}.reviews")
    assert_same_rows(reviews_df, read_table(spark, input_dir, "app_reviews"))


def test_jobs_clean_up_intermediate_tables(spark, hostile_dir, output_dir):
    def list_temp_tables():
        checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
        return {*checkpoint_dir.glob("rows_*"), *checkpoint_dir.glob("scratch_*")}

    tables_before = list_temp_tables()
    appstore.bulk_insert_apps(spark, hostile_dir, output_dir)
    appstore.apply_app_change_sets(spark, hostile_dir, output_dir)
    result_df = regional.resolve_performer_identities(spark, hostile_dir)
    assert list_temp_tables() - tables_before == {
        Path(result_df.inputFiles()[0].removeprefix("file:")).parent
    }
