"""Atomic changes to the app store.

Each change is committed or rejected once per warehouse and change ID, so restarts are idempotent.
The store version's report records the rows affected by each statement and any rejection reasons.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.functions.matching import greater_than
from strataweave.operators.census import count_rows
from strataweave.operators.changes import ChangeSet
from strataweave.operators.integrity import NotNull, Unique
from strataweave.plans.appstore.store import (
    FOREIGN_KEYS,
    APP_FOREIGN_KEYS,
    REVIEW_APP_FOREIGN_KEY,
    STORE_SCHEMAS,
    get_max_row_no,
    open_store,
)
from strataweave.sinks.commits import Commit, commit_changes
from strataweave.sinks.layers import Layer
from strataweave.sinks.scratch import Scratch

UNIQUE_APP = Unique("apps", "id")
INSERT_CONSTRAINTS = (
    NotNull("apps", "id"),
    UNIQUE_APP,
    Unique("pricing_plans", "plan_id"),
    NotNull("apps_categories", "category_id"),
    *FOREIGN_KEYS,
)


class NewApp(NamedTuple):
    app_id: str
    title: str
    plan_id: str
    price: float


NEW_APP = NewApp("app-new", "Restock Bell", "plan-new", 14.99)
DEVELOPER_TO_DELETE = "Vantrixel Labs"
HALVE_PRICES_LABEL = "halve plan prices"


def _count_rows_before_and_after(commit: Commit) -> DataFrame:
    before, after = commit.before, commit.after
    return count_rows(
        rows_before={name: before[name] for name in STORE_SCHEMAS},
        rows_after={name: after[name] for name in STORE_SCHEMAS},
    )


def insert_records(
    store: Layer,
    change_id: str,
    records_by_table: Mapping[str, Sequence[Mapping[str, Any]]],
) -> Commit:
    """Atomically insert records into several tables, rejecting all if one violates a constraint.

    Each record gets a new `row_no`. Violations in existing rows do not block the insert.
    """

    def build_changes(changes: ChangeSet) -> None:
        row_numbers = count(get_max_row_no(changes.tables) + 1)
        for table, rows in records_by_table.items():
            if "row_no" in changes.tables[table].columns:
                rows = [{**row, "row_no": next(row_numbers)} for row in rows]
            changes.insert(table, rows)

    return commit_changes(
        store, change_id, build_changes, new_row_constraints=INSERT_CONSTRAINTS
    )


def onboard_app(store: Layer, new_app: NewApp = NEW_APP) -> Commit:
    """Insert an app along with one or two rows in each table that references it."""
    app_id, title, plan_id, price = new_app
    category_id = store.table("categories").agg(F.min("category_id")).first()[0]
    app_key = {"app_id": app_id}
    plan_key = {"app_id": app_id, "plan_id": plan_id}
    records_by_table = {
        "apps": [{"id": app_id, "title": title, "reviews_count": 0}],
        "apps_categories": [app_key | {"category_id": category_id}],
        "key_benefits": [app_key | {"title": "Timely notices"}],
        "pricing_plans": [plan_key | {"price": price}],
        "pricing_plan_features": [plan_key | {"feature": "Daily digest"}],
        "reviews": [
            app_key | {"author": "Orlu Shop", "rating": 5, "posted_at": "2020-09-30"},
            app_key | {"author": "Nevik Shop", "rating": 4, "posted_at": "2020-09-30"},
        ],
    }
    return insert_records(store, f"onboard {app_id}", records_by_table)


def halve_prices(store: Layer, change_id: str = HALVE_PRICES_LABEL) -> Commit:
    """Halve every price above zero."""

    def build_changes(changes: ChangeSet) -> None:
        changes.update(
            "pricing_plans", {"price": F.col("price") / 2}, greater_than("price", 0)
        )

    return commit_changes(store, change_id, build_changes)


def delete_developer(
    store: Layer, change_id: str, developer: str = DEVELOPER_TO_DELETE
) -> Commit:
    """Delete a developer's apps, cascading to every row that references them."""

    def build_changes(changes: ChangeSet) -> None:
        changes.delete(
            "apps", F.col("developer") == developer, cascade=APP_FOREIGN_KEYS
        )

    return commit_changes(store, change_id, build_changes)


def onboard_app_atomically(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    app_id: str = NEW_APP.app_id,
    title: str = NEW_APP.title,
    plan_id: str = NEW_APP.plan_id,
    price: float = NEW_APP.price,
) -> DataFrame:
    """Atomically insert an app with its category, benefit, plan, feature and reviews.

    The app is assigned to the category with the lowest ID. The entire change is rejected if the
    app ID or plan ID already exists.
    """
    store = open_store(spark, data_dir, output_dir)
    counts_df = _count_rows_before_and_after(
        onboard_app(store, NewApp(app_id, title, plan_id, price))
    )
    return counts_df.selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_inserted",
        "rows_after",
    )


def halve_plan_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    change_id: str = HALVE_PRICES_LABEL,
) -> DataFrame:
    """Halve the price of every paid plan. Pass a new `change_id` to halve the prices again."""
    commit = halve_prices(open_store(spark, data_dir, output_dir), change_id)
    return commit.after["pricing_plans"].withColumn("updated", greater_than("price", 0))


def delete_apps_cascade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    developer: str = DEVELOPER_TO_DELETE,
) -> DataFrame:
    """Atomically delete a developer's apps and every row that references them.

    Deletes are idempotent, so each run is a new change that removes any remaining matches.
    """
    store = open_store(spark, data_dir, output_dir)
    commit = delete_developer(
        store, f"delete {developer} from {store.label}", developer
    )
    return _count_rows_before_and_after(commit).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def _update_reviewed_apps(scratch: Scratch, changes: ChangeSet) -> None:
    reviews_df = changes.tables["reviews"].filter(F.isnotnull("app_id"))
    counts_df = scratch.materialize(
        reviews_df.groupBy("app_id").count().toDF("id", "reviews_count")
    )
    changes.insert("apps", counts_df.select("id"), unless_taken="id")
    changes.update_from("apps", counts_df, "id")


def _rescale_and_prune_apps(changes: ChangeSet) -> None:
    changes.update("apps", {"rating": F.col("rating") / 2})
    changes.delete("apps", F.isnull("title"))


def apply_app_change_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply two change sets in order, each only if the review-to-app foreign key holds afterwards.

    The first inserts apps that appear only in reviews and corrects the review counts. The second
    halves the ratings and deletes apps with a null title.
    """
    store = open_store(spark, data_dir, output_dir)
    constraints = [UNIQUE_APP, REVIEW_APP_FOREIGN_KEY]
    with Scratch(spark) as scratch:
        commit_changes(
            store,
            "adopt reviewed apps",
            partial(_update_reviewed_apps, scratch),
            constraints,
        )
    commit_changes(
        store, "rescale and prune apps", _rescale_and_prune_apps, constraints
    )
    return store.table("apps")
