"""Test that per-version metrics read only changed data and match a full recomputation."""

from pathlib import Path
from unittest.mock import patch

import pytest

from strataweave.plans import appstore
from strataweave.plans.appstore import read_back
from strataweave.plans.appstore.changes import halve_prices, onboard_app
from strataweave.plans.appstore.deliveries import append_reviews
from strataweave.plans.appstore.duckdb_sql import METRICS_BY_VERSION
from strataweave.plans.appstore.lookups import AUTHOR, PLAN
from strataweave.plans.appstore.store import open_store
from strataweave.sources.deliveries import Delivery
from tests.support import add_rows, assert_matches_sql, build_line_records, write_tables


@pytest.fixture
def odd_store(tmp_path) -> str:
    """Write synthetic tables with nulls, duplicate IDs and orphans referencing the next new app."""
    reviews = [
        {"app_id": "kept", "author": AUTHOR, "rating": 5},
        {"app_id": "kept", "author": AUTHOR, "rating": 5},
        {"app_id": "gone", "author": AUTHOR, "rating": 5},
        {"app_id": "app-new", "author": "NevikShop", "rating": 5},
        {"app_id": "", "author": ""},
        {},
    ]
    plan = {"sheet": "pricing_plans", "plan_id": "p", "title": PLAN}
    details = [
        {"sheet": "categories", "category_id": "c"},
        plan | {"app_id": "gone", "price": 20.0},
        plan | {"app_id": "kept", "price": 20.0},
        {"sheet": "pricing_plans"},
        {"sheet": "pricing_plan_features", "app_id": "kept", "plan_id": "plan-new"},
        {"sheet": "key_benefits", "app_id": "unknown"},
    ]
    lines = [
        "app_id,author,rating,posted_at",
        f"kept,{AUTHOR},1,2020-10-01",
        "unknown,Ana,5,2020-10-01",
        ",Ana,5,2020-10-01",
    ]
    return write_tables(
        tmp_path / "tables",
        apps=[
            {"id": "kept", "rating": 5.0},
            {"id": "gone", "rating": 5.0, "developer": "Vantrixel Labs"},
        ],
        app_reviews=[row | {"row_no": row_no} for row_no, row in enumerate(reviews)],
        app_details=[row | {"row_no": row_no} for row_no, row in enumerate(details)],
        dump_lines=build_line_records({"reviews-1.csv": lines}),
    )


@pytest.fixture
def queries_of_table():
    """Yield a function that counts the metrics queries that have read a given table so far."""
    scanned_tables = []
    compute_metrics = read_back.store_figures

    def record_scanned_tables(*args):
        metrics_df = compute_metrics(*args)
        scanned_tables.extend(
            {Path(file).parents[1].name for file in metrics_df.inputFiles()}
        )
        return metrics_df

    with patch.object(read_back, "store_figures", record_scanned_tables):
        yield scanned_tables.count


def test_unchanged_tables_are_not_queried_again(spark, odd_store, queries_of_table):
    metrics_df = appstore.app_store_read_back(spark, odd_store)
    assert_matches_sql(metrics_df, odd_store, METRICS_BY_VERSION)
    assert [*map(queries_of_table, ("key_benefits", "reviews", "pricing_plans"))] == [
        3,
        4,
        4,
    ]


def test_rejected_change_reuses_metrics_without_querying(
    spark, odd_store, queries_of_table
):
    conflicting_plan = {"row_no": 99, "sheet": "pricing_plans", "plan_id": "plan-new"}
    add_rows(Path(odd_store), "app_details", [conflicting_plan])
    metrics_df = appstore.app_store_read_back(spark, odd_store)
    assert_matches_sql(metrics_df, odd_store, METRICS_BY_VERSION)
    assert queries_of_table("apps") == 4


def test_metrics_are_independent_of_previously_queried_version(
    spark, odd_store, output_dir
):
    store = open_store(spark, odd_store, output_dir)
    append_version = append_reviews(store, Delivery(spark, odd_store))
    versions = [
        0,
        append_version,
        onboard_app(store).number,
        halve_prices(store).number,
        append_version,
    ]
    full_metrics = {
        n: next(read_back.compute_metrics_by_version(store, [n]))[1:]
        for n in set(versions)
    }
    incremental_metrics = [
        metrics[1:] for metrics in read_back.compute_metrics_by_version(store, versions)
    ]
    assert incremental_metrics == [full_metrics[version] for version in versions]
    assert len(set(incremental_metrics)) == 4
