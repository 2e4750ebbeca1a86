"""Search stored app documents by their embedded records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from strataweave.functions.matching import at_least, less_than, equals
from strataweave.operators.nesting import EmbeddedSearch, search_embedded
from strataweave.plans.appstore.documents import DOCUMENTS_LAYER, assemble_app_documents
from strataweave.plans.appstore.lookups import (
    AUTHOR,
    CATEGORY,
    PLAN,
    PRICE_BELOW,
    TOP_RATING,
)
from strataweave.sinks.layers import Warehouse


def search_apps(
    warehouse: Warehouse, searches: Mapping[str, EmbeddedSearch]
) -> DataFrame:
    """Run the named searches, reading only the warehouse's stored apps collection."""
    apps = warehouse.layer(DOCUMENTS_LAYER).table("apps")
    return search_embedded(apps, searches, "id", "title", "rating")


def search_stored_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    category: str = CATEGORY,
    plan: str = PLAN,
    price_below: float = PRICE_BELOW,
    author: str = AUTHOR,
    least_rating: float = TOP_RATING,
) -> DataFrame:
    """Search stored app documents by category, by plan title and price, or by review author.

    `data_dir` is either a warehouse containing the documents or a directory of source tables, in
    which case the documents are built and written first.
    """
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.has_layer(DOCUMENTS_LAYER):
        warehouse = Warehouse(spark, output_dir)
        assemble_app_documents(spark, data_dir, warehouse.location)
    searches = {
        "category": EmbeddedSearch(
            "categories", lambda item: equals(item["title"], category)
        ),
        "plan": EmbeddedSearch(
            "pricing_plans",
            lambda item: equals(item["title"], plan)
            & less_than(item["price"], price_below),
        ),
        "review": EmbeddedSearch(
            "reviews",
            lambda item: equals(item["author"], author),
            at_least("rating", least_rating),
        ),
    }
    return search_apps(warehouse, searches)
