"""Naive DuckDB reference queries that compute the expected results for the product job tests."""

from strataweave.plans.duckdb_sql import top_n_sql

_SNACKS = ["Snacks", "Sweet snacks", "Confectioneries", "Candies", "Chews"]

PRODUCT_COUNTS = """
    SELECT count(*) AS products, count(*) FILTER (packaging = 'Plastic') AS plastic_products,
           count(packaging) AS with_packaging
    FROM food_products"""

SNACK_PRODUCTS = f"""
    SELECT product_id, product_name,
           coalesce(categories IN {tuple(_SNACKS)}, false) AS text_match,
           coalesce(list_has_any(category_tags, {_SNACKS}), false) AS tag_match
    FROM food_products WHERE text_match OR tag_match"""

RECENTLY_MODIFIED_PRODUCTS = """
    SELECT product_id, code, product_name FROM food_products WHERE last_modified_t >= 1601856000"""

PRODUCTS_BY_PLACE_AND_STORE = """
    SELECT product_id, code, creator, product_name, brands FROM food_products
    WHERE stores = 'Greenhollow Pantry' AND manufacturing_places = 'Dunmarrow, VX'"""

NAMED_PRODUCTS_BY_BRAND = top_n_sql(
    """SELECT product_id, code, creator, product_name, brands FROM food_products
       WHERE contains(brands, 'Tolvane Pim''s') AND product_name <> ''""",
    "product_name, product_id",
    7,
)

PRODUCTS_BY_BRAND_LIST = top_n_sql(
    """SELECT product_id, code, product_name, brands FROM food_products
       WHERE contains(brands, 'Z&Q''s') OR contains(brands, 'Brindok''s')
          OR brands = 'Velmor Cocoa, Velmor'""",
    "product_name NULLS FIRST, product_id",
    8,
)

PRODUCTS_AFTER_REMOVAL = """
    SELECT product_id, code, creator, product_name, packaging FROM food_products
    WHERE creator IS DISTINCT FROM 'bulk-import' OR packaging = 'Plastic'"""
