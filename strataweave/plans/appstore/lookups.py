"""Lookup queries for apps and their reviews.

Queries on embedded fields read the child tables directly, which avoids building nested documents
only to flatten them again. `data_dir` may also be a warehouse, in which case the latest committed
version of its store is read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.functions.matching import at_least, less_than, equals, has_field
from strataweave.operators.census import Tables
from strataweave.operators.joins import lookup_join, semi_join
from strataweave.operators.ranking import top_k
from strataweave.plans.appstore.documents import select_document_rows
from strataweave.plans.appstore.store import read_store_tables
from strataweave.session import run_concurrently
from strataweave.sinks.layers import Warehouse
from strataweave.sinks.layout import estimate_bucket_count, write_bucketed

CATEGORY = "Trust and security"
PLAN, PRICE_BELOW = "Premium Plan", 12.99
AUTHOR, TOP_RATING = "Quillmoor Yarn Depot", 5.0


def _semi_join_apps(apps: DataFrame, child_df: DataFrame) -> DataFrame:
    return apps.join(
        child_df.select(F.col("app_id").alias("id")).distinct(), "id", "semi"
    )


def most_reviewed_apps(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the top apps by advertised review count."""
    apps = read_store_tables(spark, data_dir, "apps")["apps"].filter(
        has_field("reviews_count")
    )
    return top_k(apps, [F.desc("reviews_count"), "id"], limit)


def apps_in_category(
    spark: SparkSession, data_dir: str, *, title: str = CATEGORY
) -> DataFrame:
    """Return the apps in any category with the given title."""
    tables = read_store_tables(spark, data_dir)
    categories = select_document_rows(tables, "categories", "title").filter(
        equals("title", title)
    )
    category_ids = categories.select(F.col("id").alias("category_id"))
    app_categories = lookup_join(
        tables["apps_categories"], category_ids, "category_id", "semi"
    )
    return _semi_join_apps(tables["apps"], app_categories)


def premium_priced_apps(
    tables: Tables, title: str = PLAN, price_below: float = PRICE_BELOW
) -> DataFrame:
    """Return apps with a plan priced the same as any plan named `title` under `price_below`."""
    plans = select_document_rows(tables, "pricing_plans", "title", "price")
    matching_plans = plans.filter(
        equals("title", title) & less_than("price", price_below)
    )
    return _semi_join_apps(
        tables["apps"], semi_join(tables["pricing_plans"], matching_plans, "price")
    )


def apps_at_premium_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = PLAN,
    price_below: float = PRICE_BELOW,
) -> DataFrame:
    """Read the store and find apps sharing a price with any `title` plan under `price_below`."""
    return premium_priced_apps(read_store_tables(spark, data_dir), title, price_below)


def reviews_with_app_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reviews with the app title and developer, keeping reviews with no matching app."""
    tables = read_store_tables(spark, data_dir, "apps", "reviews")
    reviews = tables["reviews"].drop("posted_at")
    apps = tables["apps"].selectExpr(
        "id AS app_id", "title AS app_title", "developer", "true AS app_found"
    )
    return lookup_join(reviews, apps, "app_id", "left").fillna({"app_found": False})


def reconcile_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advertised and stored review counts, including apps found in only one table."""
    tables = read_store_tables(spark, data_dir, "apps", "reviews")
    apps = tables["apps"].selectExpr(
        "id AS app_id", "reviews_count AS advertised", "true AS listed"
    )
    reviews = tables["reviews"].filter(F.isnotnull("app_id"))
    stored_count = F.zeroifnull("count")
    found_in = (
        F.when(F.isnull("listed"), "reviews_only")
        .when(F.isnull("count"), "apps_only")
        .otherwise("both")
    )
    return apps.join(reviews.groupBy("app_id").count(), "app_id", "full").select(
        "app_id",
        "advertised",
        stored_count.alias("stored_reviews"),
        (F.col("advertised") - stored_count).alias("difference"),
        found_in.alias("found_in"),
    )


def author_reviews(
    tables: Tables, author: str = AUTHOR, least_rating: float = TOP_RATING
) -> DataFrame:
    """Return an author's reviews of apps rated at least `least_rating`, joined to app details."""
    apps = tables["apps"].filter(at_least("rating", least_rating))
    reviews = tables["reviews"].filter(F.col("author") == author)
    reviews = reviews.withColumnsRenamed({"app_id": "id", "rating": "review_rating"})
    return lookup_join(reviews, apps, "id").select(
        "row_no", *apps.columns, "author", "review_rating", "posted_at"
    )


def clustered_review_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    author: str = AUTHOR,
    least_rating: float = TOP_RATING,
) -> DataFrame:
    """Write bucketed copies of apps and reviews, then find an author's reviews of top-rated apps.

    Both tables are bucketed by app id with the same bucket count. Apps are sorted by rating and
    reviews by author.
    """
    layer = Warehouse(spark, output_dir).layer("lookup")
    tables = read_store_tables(spark, data_dir, "apps", "reviews")
    layouts = {
        "apps": (tables["apps"], "id", "rating"),
        "reviews": (tables["reviews"], "app_id", "author"),
    }
    num_buckets = estimate_bucket_count(*(df for df, _, _ in layouts.values()))
    bucketed_tables = run_concurrently(
        spark,
        lambda name: write_bucketed(layer, name, *layouts[name], num_buckets),
        list(layouts),
    )
    return author_reviews(bucketed_tables, author, least_rating)
