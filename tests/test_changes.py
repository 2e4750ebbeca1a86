import json
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strataweave.operators.changes import ChangeSet
from strataweave.operators.integrity import ForeignKey
from strataweave.plans import appstore, products, relational
from strataweave.plans.appstore import duckdb_sql as appstore_sql
from strataweave.plans.handover import export_stored_tables
from strataweave.session import create_local_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    build_line_records,
    run_sql,
    snapshot_files,
    stopped_before_publishing,
    write_tables,
)

CATEGORY = {"row_no": 40, "sheet": "categories", "category_id": "c"}
CONFLICTING_PLAN = {"row_no": 2, "sheet": "pricing_plans", "plan_id": "plan-new"}


def affected(report):
    return [
        (statement["kind"], statement["rows"]) for statement in report["statements"]
    ]


@pytest.fixture
def changes(spark):
    rows = [(6, 1, None), (7, 2, None), (None, 3, None)]
    return ChangeSet({"t": create_local_df(spark, rows, "a int, b int, day date")})


def test_statements_apply_in_order_and_skip_rows_with_null_predicates(changes):
    changes.delete("t", F.col("a") == 6)
    changes.insert("t", [{"a": "8", "day": "2020-09-30"}])
    changes.update("t", {"a": F.col("b"), "b": F.col("a")}, F.col("a") > 0)
    expected = [(2, 7, None), (None, 3, None), (None, 8, date(2020, 9, 30))]
    assert_same_rows(changes.tables["t"], expected)
    assert [statement.affected.count() for statement in changes.statements] == [1, 1, 2]


@pytest.mark.parametrize(
    "values", [{"a": "7.5"}, {"a": 2**40}, {"day": "2020-02-30"}, {"z": 1}]
)
def test_rejects_values_that_do_not_match_schema(changes, values):
    with pytest.raises(ValueError):
        changes.insert("t", [values])
    with pytest.raises(ValueError):
        changes.update("t", values)


def test_cascade_delete_is_transitive_and_keeps_existing_orphans(spark):
    def create_df(*rows):
        return create_local_df(spark, rows, "id int, parent int")

    changes = ChangeSet(
        {
            "top": create_df((1, None), (2, None)),
            "middle": create_df((10, 1), (20, 2), (30, 9)),
            "bottom": create_df((100, 10), (200, 20), (300, None)),
        }
    )
    foreign_keys = [
        ForeignKey("bottom", "parent", "middle", "id"),
        ForeignKey("middle", "parent", "top", "id"),
    ]
    changes.delete("top", F.col("id") == 1, cascade=foreign_keys)
    remaining_ids = [
        sorted(row.id for row in df.collect()) for df in changes.tables.values()
    ]
    assert remaining_ids == [[2], [20, 30], [200, 300]]


def test_duplicate_key_rejects_only_the_insert(spark, tmp_path, warehouse):
    orders = [
        {"o_orderkey": -7, "o_orderstatus": "P"},
        {"o_orderkey": 1, "o_orderpriority": "5-LOW"},
    ]
    relational.edit_table_rows(
        spark, write_tables(tmp_path, orders=orders), warehouse.location
    )
    report = warehouse.layer("sales").current.report
    assert affected(report) == [("delete", 1), ("insert", 0), ("update", 1)]


def test_onboarding_assigns_row_numbers_and_is_idempotent(
    spark, tmp_path, warehouse, output_dir
):
    orphan = {"row_no": 7, "app_id": "unheard of"}
    input_dir = write_tables(tmp_path, app_details=[CATEGORY], app_reviews=[orphan])
    for _ in range(2):
        counts_df = appstore.onboard_app_atomically(
            spark, input_dir, warehouse.location
        )
        assert_matches_sql(counts_df, input_dir, appstore_sql.ONBOARDING_COUNTS)
    reviews_df = (
        warehouse.layer("app_store").table("reviews").select("row_no", "posted_at")
    )
    assert_same_rows(
        reviews_df, [(7, None), (45, date(2020, 9, 30)), (46, date(2020, 9, 30))]
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(output_dir).rglob("*.parquet")
        )
        == 7
    )


@pytest.mark.parametrize(
    ("tables", "rule"),
    [
        ({"apps": [{"id": "app-new"}], "app_details": [CATEGORY]}, "Unique(apps, id)"),
        (
            {"app_details": [CATEGORY, CONFLICTING_PLAN]},
            "Unique(pricing_plans, plan_id)",
        ),
        ({}, "NotNull(apps_categories, category_id)"),
    ],
)
def test_rejected_onboarding_writes_no_tables(spark, tmp_path, warehouse, tables, rule):
    appstore.onboard_app_atomically(
        spark, write_tables(tmp_path, **tables), warehouse.location
    )
    version = warehouse.layer("app_store").current
    assert version.report["violations"] == {rule: 1} and not version.tables


def test_halving_prices_is_idempotent_after_crash(spark, hostile_dir, output_dir):
    source_snapshot = snapshot_files(hostile_dir)
    with stopped_before_publishing("app_store"):
        appstore.halve_plan_prices(spark, hostile_dir, output_dir)
    for _ in range(2):
        plans_df = appstore.halve_plan_prices(spark, hostile_dir, output_dir)
        assert_matches_sql(plans_df, hostile_dir, appstore_sql.HALVED_PLANS)
    assert snapshot_files(hostile_dir) == source_snapshot


def test_cascade_delete_on_loaded_store_is_atomic_and_idempotent(
    spark, hostile_dir, output_dir
):
    appstore.app_store_load(spark, hostile_dir, output_dir)
    with stopped_before_publishing("app_store"):
        appstore.delete_apps_cascade(spark, hostile_dir, output_dir)
    counts_df = appstore.app_store_load(spark, hostile_dir, output_dir)
    assert_matches_sql(counts_df, hostile_dir, appstore_sql.STORE_CENSUS)
    first_run_df = appstore.delete_apps_cascade(spark, hostile_dir, output_dir)
    rerun_df = appstore.delete_apps_cascade(spark, hostile_dir, output_dir)
    assert_matches_sql(first_run_df, hostile_dir, appstore_sql.CASCADE_COUNTS)
    assert {row.rows_deleted for row in rerun_df.collect()} == {0}


@pytest.mark.parametrize(
    ("reviewed", "committed"), [("titled", True), ("unheard of", False)]
)
def test_change_set_commits_only_if_review_foreign_keys_are_valid(
    spark, tmp_path, warehouse, reviewed, committed
):
    input_dir = write_tables(
        tmp_path,
        apps=[{"id": "titled", "title": "T", "rating": 5.0}, {"id": "untitled"}],
        app_reviews=[{"row_no": 1, "app_id": reviewed}, {"row_no": 2}],
    )
    apps_df = appstore.apply_app_change_sets(spark, input_dir, warehouse.location)
    assert_matches_sql(apps_df, input_dir, appstore_sql.APPS_AFTER_CHANGE_SETS)
    layer = warehouse.layer("app_store")
    assert affected(layer.version(1).report) == [
        ("insert", 0 if committed else 1),
        ("update", 1),
    ]
    assert layer.version(2).report["committed"] is committed


def test_documents_omit_null_fields(spark, tmp_path, warehouse, output_dir):
    input_dir = write_tables(
        tmp_path,
        apps=[{"id": "a"}],
        app_reviews=[{"row_no": 1, "app_id": "a", "rating": 5}],
        app_details=[{"row_no": 1, "sheet": "key_benefits", "app_id": "a"}],
    )
    appstore.document_store_export(spark, input_dir, output_dir)
    (file,) = Path(output_dir, "documents", "apps").rglob("part-*.json")
    document = json.loads(file.read_text())
    assert document == {"id": "a", "key_benefits": [{}], "reviews": [{"rating": 5}]}
    assert warehouse.layer("documents").table("quarantined_reviews").count() == 1


def test_large_array_is_stored_and_searched_without_truncation(
    spark, tmp_path, warehouse
):
    reviews = [
        {"row_no": n, "app_id": "a", "author": f"shop {n}"} for n in range(1, 120_001)
    ]
    input_dir = write_tables(
        tmp_path, apps=[{"id": "a", "rating": 5.0}], app_reviews=reviews
    )
    appstore.assemble_app_documents(spark, input_dir, warehouse.location)
    documents_df = spark.table(f"{warehouse.database('documents')}.apps")
    assert_same_rows(documents_df.select(F.size("reviews")), [(120_000,)])
    matches_df = appstore.search_stored_documents(
        spark, warehouse.location, author="shop 120000"
    )
    assert_same_rows(matches_df, [("review", "a", None, 5.0, 1, 120_000)])


@pytest.fixture(params=["in place", "exported"])
def committed(request, spark, tmp_path, output_dir):
    """Return a callable that provides the directory of committed tables for downstream jobs."""

    def prepare_input_dir():
        if request.param == "in place":
            return output_dir
        export_stored_tables(spark, output_dir, str(tmp_path / "exported"))
        return str(tmp_path / "exported")

    return prepare_input_dir


def test_appended_reviews_replace_earlier_ones_in_documents(
    spark, tmp_path, output_dir, committed
):
    input_dir = write_tables(
        tmp_path,
        app_reviews=[{"row_no": 50, "app_id": "a", "author": "Ana", "rating": 1}],
        dump_lines=build_line_records(
            {"reviews-0.csv": ["header", "a,Ana,2,", "a,Bo,4,", "a,Ana,3,"]}
        ),
    )
    appstore.append_review_files(spark, input_dir, output_dir)
    documents_df = appstore.review_documents(spark, committed())
    assert_same_rows(
        documents_df, [("a_Ana", "a", "Ana", 3, None), ("a_Bo", "a", "Bo", 4, None)]
    )


def test_foreign_key_audit_finds_orphans_after_cascade(
    spark, tmp_path, output_dir, committed
):
    input_dir = write_tables(
        tmp_path,
        apps=[{"id": "gone", "developer": "Vantrixel Labs"}, {"id": "kept"}],
        app_details=[
            CATEGORY,
            {
                "row_no": 1,
                "sheet": "apps_categories",
                "app_id": "kept",
                "category_id": "c",
            },
            {"row_no": 2, "sheet": "pricing_plans", "app_id": "gone", "plan_id": "p"},
            {
                "row_no": 3,
                "sheet": "pricing_plan_features",
                "app_id": "kept",
                "plan_id": "p",
            },
        ],
    )
    appstore.delete_apps_cascade(spark, input_dir, output_dir)
    violations_df = appstore.app_foreign_key_violations(spark, committed())
    assert_same_rows(violations_df, [("pricing_plan_features", "plan_id", 3, "p")])


def test_resumed_run_does_not_reapply_committed_changes(spark, hostile_dir, warehouse):
    with stopped_before_publishing("app_store", survivals=3):
        appstore.app_store_read_back(spark, hostile_dir, warehouse.location)
    metrics_df = appstore.app_store_read_back(spark, hostile_dir, warehouse.location)
    assert_matches_sql(metrics_df, hostile_dir, appstore_sql.METRICS_BY_VERSION)
    assert warehouse.layer("app_store").current.number == 5


def replay_changes_sequentially(data_dir):
    source_table = run_sql(data_dir, "FROM food_products")
    documents = {row["product_id"]: row for row in source_table.to_pylist()}
    outcome_counts = Counter(applied=0, refused=0, without_effect=0, unusable=0)
    feed = run_sql(
        data_dir, "FROM dump_lines WHERE feed = 'product_changes' ORDER BY line_id"
    )
    for line in feed["line"].to_pylist():
        try:
            change = json.loads(line)
            op, key = change.get("op"), change.get("product_id")
            is_valid = key is not None and all(
                isinstance(v, str | None) for v in change.values()
            )
        except (ValueError, AttributeError):
            is_valid = False
        if not is_valid or op not in ("insert", "replace", "remove"):
            outcome_counts["unusable"] += 1
        elif (op == "insert") == (key in documents):
            outcome_counts["refused" if op == "insert" else "without_effect"] += 1
        else:
            outcome_counts["applied"] += 1
            documents[key] = {
                name: change.get(name) for name in source_table.column_names
            }
            if op == "remove":
                del documents[key]
    return documents.values(), outcome_counts


def test_product_change_feed_matches_sequential_replay(spark, data_dir, warehouse):
    documents, counts = replay_changes_sequentially(data_dir)
    for _ in range(2):
        products_df = products.apply_product_changes(
            spark, data_dir, warehouse.location
        )
        assert_same_rows(products_df, documents)
    layer = warehouse.layer("products")
    assert layer.current.report | {
        "unusable": layer.table("quarantine").count()
    } == dict(counts)


def test_product_removal_is_idempotent(spark, hostile_dir, warehouse):
    remaining = products.remove_matching_products(
        spark, hostile_dir, warehouse.location
    ).count()
    products.remove_matching_products(spark, hostile_dir, warehouse.location)
    layer = warehouse.layer("products")
    source_table = run_sql(hostile_dir, "FROM food_products")
    assert affected(layer.version(1).report) == [
        ("delete", len(source_table) - remaining)
    ]
    assert affected(layer.version(2).report) == [("delete", 0)]
    assert layer.table("products").columns == source_table.column_names
