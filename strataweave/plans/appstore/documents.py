"""Export the app store as document collections: JSON Lines keyed by `id`, omitting null fields.

Rows are deduplicated by id, keeping the highest `row_no`. Embedded arrays preserve source file
order and are never truncated.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.functions.text import composite_key
from strataweave.operators.census import Tables, count_rows
from strataweave.operators.joins import lookup_join
from strataweave.operators.nesting import Embedding, embed, paginate_embedding
from strataweave.operators.ranking import latest_per_key
from strataweave.plans.appstore.store import read_store_tables
from strataweave.sinks.layers import Warehouse

DOCUMENTS_LAYER = "documents"
COLLECTIONS = ("apps", "reviews", "categories", "pricing_plans")
ID_COLUMNS = {"apps": "id", "categories": "category_id", "pricing_plans": "plan_id"}
PAGE_SIZE = 500


def document_id(collection: str) -> Column:
    """Return the document id expression for a collection; null if the source row has no key."""
    if collection == "reviews":
        return composite_key("app_id", "author")
    return F.col(ID_COLUMNS[collection])


def select_document_rows(tables: Tables, collection: str, *fields: str) -> DataFrame:
    """Select `id` and the given fields from the latest row for each non-null document id."""
    df = tables[collection].select(
        document_id(collection).alias("id"), "row_no", *fields
    )
    return latest_per_key(df.filter(F.isnotnull("id")), "id", "row_no").drop("row_no")


def _app_child_embedding(name: str, child_df: DataFrame, *fields: str) -> Embedding:
    return Embedding(name, child_df, "app_id", "row_no", F.struct(*fields))


def _benefits_embedding(tables: Tables) -> Embedding:
    return _app_child_embedding(
        "key_benefits", tables["key_benefits"], "title", "description"
    )


def _reviews_embedding(tables: Tables) -> Embedding:
    return _app_child_embedding(
        "reviews", tables["reviews"], "author", "rating", "posted_at"
    )


def _app_ids_embedding(tables: Tables) -> Embedding:
    return Embedding(
        "app_ids", tables["apps_categories"], "category_id", "row_no", F.col("app_id")
    )


def nest_apps(tables: Tables) -> DataFrame:
    """Build app documents with embedded benefits, reviews, categories and pricing plans."""
    titles = select_document_rows(tables, "categories", "title").withColumnRenamed(
        "id", "category_id"
    )
    app_categories = lookup_join(tables["apps_categories"], titles, "category_id")
    categories = _app_child_embedding(
        "categories", app_categories, "category_id", "title"
    )
    return embed(
        tables["apps"],
        "id",
        _benefits_embedding(tables),
        _reviews_embedding(tables),
        replace(categories, keys_like=tables["apps_categories"]),
        _app_child_embedding(
            "pricing_plans", tables["pricing_plans"], "plan_id", "title", "price"
        ),
    )


def nest_reviews(tables: Tables) -> DataFrame:
    """Build review documents from the latest review per app and author."""
    return select_document_rows(
        tables, "reviews", "app_id", "author", "rating", "posted_at"
    )


def nest_categories(tables: Tables) -> DataFrame:
    """Build category documents with embedded app ids."""
    return embed(
        select_document_rows(tables, "categories", "title"),
        "id",
        _app_ids_embedding(tables),
    )


def nest_plans(tables: Tables) -> DataFrame:
    """Build pricing plan documents with embedded feature descriptions."""
    features_df = tables["pricing_plan_features"]
    features = Embedding("features", features_df, "plan_id", "row_no", F.col("feature"))
    return embed(
        select_document_rows(tables, "pricing_plans", "app_id", "title", "price"),
        "id",
        features,
    )


def _quarantine_missing_ids(tables: Tables, *collections: str) -> dict[str, DataFrame]:
    """Return a quarantine table per collection, holding the source rows with a null document id."""
    return {
        f"quarantined_{name}": tables[name].filter(document_id(name).isNull())
        for name in collections
    }


def _write_collections(
    spark: SparkSession, output_dir: str | None, tables: Tables
) -> Tables:
    with Warehouse(spark, output_dir).layer(DOCUMENTS_LAYER).draft() as draft:
        return draft.replace(tables, file_format="json")


def _write_collection(
    spark: SparkSession, output_dir: str | None, name: str, documents: DataFrame
) -> DataFrame:
    return _write_collections(spark, output_dir, {name: documents})[name]


def embed_app_benefits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one document per app, with its key benefits as an ordered array of structs."""
    tables = read_store_tables(spark, data_dir)
    return _write_collection(
        spark,
        output_dir,
        "apps",
        embed(tables["apps"], "id", _benefits_embedding(tables)),
    )


def assemble_app_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one complete document per app, with its benefits, reviews, categories and plans."""
    return _write_collection(
        spark, output_dir, "apps", nest_apps(read_store_tables(spark, data_dir))
    )


def review_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reviews keyed by app and author, and quarantine rows missing either key."""
    tables = read_store_tables(spark, data_dir)
    collections = {"reviews": nest_reviews(tables)} | _quarantine_missing_ids(
        tables, "reviews"
    )
    return _write_collections(spark, output_dir, collections)["reviews"]


def category_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one document per category, with the ids of all its apps."""
    categories = nest_categories(read_store_tables(spark, data_dir))
    return _write_collection(spark, output_dir, "categories", categories)


def plan_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one document per pricing plan, with its feature descriptions."""
    plans = nest_plans(read_store_tables(spark, data_dir))
    return _write_collection(spark, output_dir, "pricing_plans", plans)


def category_app_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write each category's app ids as numbered pages that clients can fetch individually."""
    tables = read_store_tables(spark, data_dir)
    categories = select_document_rows(tables, "categories")
    pages = paginate_embedding(categories, "id", _app_ids_embedding(tables), page_size)
    return _write_collection(spark, output_dir, "category_pages", pages)


def app_review_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write each app's reviews as numbered pages that clients can fetch individually."""
    tables = read_store_tables(spark, data_dir)
    pages = paginate_embedding(
        tables["apps"], "id", _reviews_embedding(tables), page_size
    )
    return _write_collection(spark, output_dir, "review_pages", pages)


def document_store_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all four collections in one commit and reconcile row counts against the source.

    Each source row is written as a document, rejected for a missing id, or replaced by a later row.
    """
    tables = read_store_tables(spark, data_dir)
    collections = {
        "reviews": nest_reviews(tables),
        "apps": nest_apps(tables),
        "categories": nest_categories(tables),
        "pricing_plans": nest_plans(tables),
    }
    written = _write_collections(
        spark, output_dir, collections | _quarantine_missing_ids(tables, *COLLECTIONS)
    )
    return count_rows(
        "collection_name",
        source_rows={name: tables[name] for name in COLLECTIONS},
        document_count={name: written[name] for name in COLLECTIONS},
        rejected_rows={name: written[f"quarantined_{name}"] for name in COLLECTIONS},
    ).withColumn(
        "replaced_rows", F.expr("source_rows - document_count - rejected_rows")
    )
