"""Count and search product documents. Strings match exactly and sort by code point."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.functions.matching import (
    at_least,
    not_equals,
    equals,
    has_field,
    contains_any,
    contains_text,
    matches_any,
)
from strataweave.operators.ranking import top_k
from strataweave.sources.tables import read_table

# Category values classified as snacks.
SNACK_CATEGORIES = ("Snacks", "Sweet snacks", "Confectioneries", "Candies", "Chews")
NAME_SORT_COLUMNS = ("product_name", "product_id")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "food_products")


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all products, those with plastic packaging, and those with non-null packaging."""
    return _read_products(spark, data_dir).agg(
        F.count("*").alias("products"),
        F.count_if(equals("packaging", "Plastic")).alias("plastic_products"),
        F.count_if(has_field("packaging")).alias("with_packaging"),
    )


def products_in_categories(
    spark: SparkSession, data_dir: str, *, categories: Sequence[str] = SNACK_CATEGORIES
) -> DataFrame:
    """Find products in any of the categories, matching on the full category string or a tag."""
    flagged_df = _read_products(spark, data_dir).select(
        "product_id",
        "product_name",
        matches_any("categories", *categories).alias("text_match"),
        contains_any("category_tags", *categories).alias("tag_match"),
    )
    return flagged_df.filter("text_match OR tag_match")


def products_modified_since(
    spark: SparkSession, data_dir: str, *, epoch_seconds: int = 1601856000
) -> DataFrame:
    """Return products modified at or after the given Unix timestamp."""
    modified_df = _read_products(spark, data_dir).filter(
        at_least("last_modified_t", epoch_seconds)
    )
    return modified_df.select("product_id", "code", "product_name")


def products_by_place_and_store(
    spark: SparkSession,
    data_dir: str,
    *,
    place: str = "Dunmarrow, VX",
    store: str = "Greenhollow Pantry",
) -> DataFrame:
    """Find products by exact match on manufacturing place and store."""
    condition = equals("manufacturing_places", place) & equals("stores", store)
    matched_df = _read_products(spark, data_dir).filter(condition)
    return matched_df.select("product_id", "code", "creator", "product_name", "brands")


def named_products_of_brand(
    spark: SparkSession, data_dir: str, *, brand: str = "Tolvane Pim's", limit: int = 7
) -> DataFrame:
    """Return the first products by name whose `brands` contains `brand`, excluding unnamed ones."""
    has_name = not_equals("product_name", None) & not_equals("product_name", "")
    matched_df = _read_products(spark, data_dir).filter(
        contains_text("brands", brand) & has_name
    )
    projected_df = matched_df.select(
        "product_id", "code", "creator", "product_name", "brands"
    )
    return top_k(projected_df, NAME_SORT_COLUMNS, limit)


def products_of_brand_list(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = ("Z&Q's", "Brindok's"),
    exact: Sequence[str] = ("Velmor Cocoa, Velmor",),
    limit: int = 8,
) -> DataFrame:
    """Return the first products by name whose `brands` matches a regex or an exact string."""
    matched_df = _read_products(spark, data_dir).filter(
        matches_any("brands", *map(re.compile, patterns), *exact)
    )
    return top_k(
        matched_df.select("product_id", "code", "product_name", "brands"),
        NAME_SORT_COLUMNS,
        limit,
    )
