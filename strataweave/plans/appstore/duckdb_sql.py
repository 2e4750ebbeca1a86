"""Naive DuckDB reference queries that compute the expected app store job results for tests."""

from strataweave.plans.duckdb_sql import top_n_sql, union_all
from strataweave.sources.duckdb_sql import data_lines, loaded_rows, typed_columns_sql

# Columns of each store table, excluding `row_no`.
_COLUMNS = {
    "apps": "*",
    "reviews": "app_id, author, rating, posted_at",
    "categories": "category_id, title",
    "apps_categories": "app_id, category_id",
    "key_benefits": "app_id, title, description",
    "pricing_plans": "plan_id, app_id, title, price",
    "pricing_plan_features": "app_id, plan_id, feature",
}
REVIEW_ID = "replace(app_id || '_' || author, ' ', '')"
_DOCUMENT_IDS = {
    "apps": "id",
    "reviews": REVIEW_ID,
    "categories": "category_id",
    "pricing_plans": "plan_id",
}


def _latest_per_id_sql(table: str) -> str:
    return f"""(
        SELECT {_DOCUMENT_IDS[table]} AS id, * FROM {table} WHERE id IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY id))"""


_SHEETS = [table for table in _COLUMNS if table not in ("apps", "reviews")]
_LOOKUP_CTES = f"""
    known_categories AS {_latest_per_id_sql("categories")},
    known_plans AS {_latest_per_id_sql("pricing_plans")},
    links AS (
        SELECT l.row_no, l.app_id, l.category_id, c.title
        FROM apps_categories l JOIN known_categories c USING (category_id))
"""
_STORE_CTE_PREFIX = "WITH reviews AS (FROM app_reviews), "
_STORE_CTE_PREFIX += "".join(
    f"{name} AS (FROM app_details WHERE sheet = '{name}'), " for name in _SHEETS
)
_STORE_CTE_PREFIX += _LOOKUP_CTES

# Tables

STORE_CENSUS = _STORE_CTE_PREFIX + union_all(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
               (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table})) AS distinct_rows"""
    for table, columns in _COLUMNS.items()
)

_FOREIGN_KEYS = [
    *(
        (table, "app_id", "apps", "id")
        for table in _COLUMNS
        if "app_id" in _COLUMNS[table]
    ),
    ("apps_categories", "category_id", "categories", "category_id"),
    ("pricing_plan_features", "plan_id", "pricing_plans", "plan_id"),
]
_VIOLATIONS = union_all(
    f"""
    SELECT '{table}' AS child_table, '{column}' AS child_column, row_no, {column} AS missing_value
    FROM {table} c
    WHERE {column} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.{parent_key} = c.{column})"""
    for table, column, parent, parent_key in _FOREIGN_KEYS
)
FOREIGN_KEY_VIOLATIONS = _STORE_CTE_PREFIX + _VIOLATIONS

_INSERTED_ROW_COUNTS = dict.fromkeys(_COLUMNS, 1) | {"categories": 0, "reviews": 2}
ONBOARDING_COUNTS = _STORE_CTE_PREFIX + union_all(
    f"""
    SELECT '{table}' AS table_name, rows_before, rows_inserted,
           rows_before + rows_inserted AS rows_after
    FROM (SELECT (SELECT count(*) FROM {table}) AS rows_before,
                 if(EXISTS (FROM apps WHERE id = 'app-new')
                    OR EXISTS (FROM pricing_plans WHERE plan_id = 'plan-new')
                    OR NOT EXISTS (FROM known_categories), 0, {row_count})::BIGINT AS rows_inserted)"""
    for table, row_count in _INSERTED_ROW_COUNTS.items()
)

_APP_ID_EXPRESSIONS = dict.fromkeys(_COLUMNS, "app_id") | {
    "apps": "id",
    "categories": "NULL",
}
CASCADE_COUNTS = _STORE_CTE_PREFIX + union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before,
           count(*) FILTER (goes) AS rows_deleted, rows_before - rows_deleted AS rows_after
    FROM (SELECT {app_id_expr} IN (SELECT id FROM apps WHERE developer = 'Vantrixel Labs') AS goes
          FROM {table})""" for table, app_id_expr in _APP_ID_EXPRESSIONS.items())

HALVED_PLANS = f"""{_STORE_CTE_PREFIX}
    SELECT row_no, plan_id, app_id, title, if(updated, price / 2, price) AS price, updated
    FROM (SELECT *, coalesce(price > 0 AND NOT isnan(price), false) AS updated
          FROM pricing_plans)"""

APPS_AFTER_CHANGE_SETS = """
    WITH adopted AS (
        SELECT id, url, title, developer, developer_link, icon, rating,
               coalesce(stored, reviews_count) AS reviews_count, stored
        FROM apps FULL JOIN (
            SELECT app_id AS id, count(*) AS stored FROM app_reviews
            WHERE app_id IS NOT NULL GROUP BY ALL) USING (id)),
    decided AS (
        SELECT *, bool_or(title IS NULL AND stored IS NOT NULL) OVER () AS refused FROM adopted)
    SELECT * EXCLUDE (stored, refused) REPLACE (if(refused, rating, rating / 2) AS rating)
    FROM decided WHERE refused OR title IS NOT NULL"""

APPS_AFTER_BULK_INSERT = f"""
    WITH offered AS (
        SELECT {typed_columns_sql('apps')}, file_name, reason FROM {data_lines('apps')}),
    flawed AS (
        SELECT file_name FROM offered
        QUALIFY count(*) FILTER (reason IS NULL) OVER (PARTITION BY id) > 1
             OR reason IS NOT NULL OR id IS NULL OR id IN (SELECT id FROM apps))
    SELECT *, NULL::VARCHAR AS source_file FROM apps
    UNION ALL
    SELECT * EXCLUDE (reason) FROM offered ANTI JOIN flawed USING (file_name)"""

REVIEWS_AFTER_APPEND = f"""
    SELECT row_no, NULL::BIGINT AS line_id, * EXCLUDE (row_no) FROM app_reviews
    UNION ALL
    SELECT NULL, * FROM {loaded_rows('reviews')}"""

# Documents


def _child_records_sql(table: str, *fields: str) -> str:
    struct_fields = ", ".join(f"'{field}': c.{field}" for field in fields)
    return f"(SELECT list({{{struct_fields}}} ORDER BY row_no) FROM {table} c WHERE c.app_id = apps.id)"


APPS_WITH_BENEFITS = f"""{_STORE_CTE_PREFIX}
    SELECT *, {_child_records_sql("key_benefits", "title", "description")} AS key_benefits FROM apps"""

APP_DOCUMENTS = f"""{_STORE_CTE_PREFIX}
    SELECT *, {_child_records_sql("key_benefits", "title", "description")} AS key_benefits,
           {_child_records_sql("reviews", "author", "rating", "posted_at")} AS reviews,
           {_child_records_sql("links", "category_id", "title")} AS categories,
           {_child_records_sql("pricing_plans", "plan_id", "title", "price")} AS pricing_plans
    FROM apps"""

REVIEW_DOCUMENTS = f"{_STORE_CTE_PREFIX} SELECT * EXCLUDE (row_no) FROM {_latest_per_id_sql('reviews')}"

CATEGORY_DOCUMENTS = f"""{_STORE_CTE_PREFIX}
    SELECT id, title, (SELECT list(l.app_id ORDER BY l.row_no) FROM apps_categories l
                       WHERE l.category_id = c.id) AS app_ids
    FROM known_categories c"""

PLAN_DOCUMENTS = f"""{_STORE_CTE_PREFIX}
    SELECT id, app_id, title, price,
           (SELECT list(f.feature ORDER BY f.row_no) FROM pricing_plan_features f
            WHERE f.plan_id = p.id) AS features
    FROM known_plans p"""

CATEGORY_PAGES = f"""{_STORE_CTE_PREFIX}
    SELECT category_id AS id, page, list(app_id ORDER BY row_no) AS app_ids
    FROM (SELECT *, (row_number() OVER (PARTITION BY category_id ORDER BY row_no) + 499) // 500
                    AS page
          FROM links)
    GROUP BY ALL"""

REVIEW_PAGES = """
    SELECT app_id AS id, page,
           list({'author': author, 'rating': rating, 'posted_at': posted_at} ORDER BY row_no)
           AS reviews
    FROM (SELECT *, (row_number() OVER (PARTITION BY app_id ORDER BY row_no) + 499) // 500 AS page
          FROM app_reviews WHERE app_id IN (SELECT id FROM apps))
    GROUP BY ALL"""

COLLECTION_COUNTS = _STORE_CTE_PREFIX + union_all(f"""
    SELECT '{table}' AS collection_name, count(*) AS source_rows,
           count(DISTINCT {key}) AS document_count, count(*) - count({key}) AS rejected_rows,
           count({key}) - count(DISTINCT {key}) AS replaced_rows
    FROM {table}""" for table, key in _DOCUMENT_IDS.items())

# Lookups

MOST_REVIEWED_APPS = top_n_sql(
    "SELECT * FROM apps WHERE reviews_count IS NOT NULL", "reviews_count DESC, id", 10
)

APPS_IN_CATEGORY = f"""{_STORE_CTE_PREFIX}
    SELECT * FROM apps WHERE id IN (SELECT app_id FROM links WHERE title = 'Trust and security')"""

_PREMIUM_APPS_QUERY = """
    SELECT * FROM apps WHERE id IN (
        SELECT app_id FROM pricing_plans WHERE price IN (
            SELECT price FROM known_plans WHERE title = 'Premium Plan' AND price < 12.99))"""
APPS_AT_PREMIUM_PRICES = _STORE_CTE_PREFIX + _PREMIUM_APPS_QUERY

REVIEWS_WITH_APP_DETAILS = """
    SELECT row_no, app_id, author, r.rating, title AS app_title, developer,
           id IS NOT NULL AS app_found
    FROM app_reviews r LEFT JOIN apps ON id = app_id"""

RECONCILED_REVIEW_COUNTS = """
    SELECT coalesce(id, app_id) AS app_id, reviews_count AS advertised,
           count(row_no) AS stored_reviews, reviews_count - count(row_no) AS difference,
           CASE WHEN count(id) = 0 THEN 'reviews_only' WHEN count(row_no) = 0 THEN 'apps_only'
                ELSE 'both' END AS found_in
    FROM apps FULL JOIN (FROM app_reviews WHERE app_id IS NOT NULL) ON id = app_id
    GROUP BY 1, 2"""

AUTHOR_REVIEWS_OF_TOP_APPS = """
    SELECT row_no, apps.*, author, app_reviews.rating AS review_rating, posted_at
    FROM app_reviews JOIN apps ON id = app_id
    WHERE author = 'Quillmoor Yarn Depot' AND apps.rating >= 5 AND NOT isnan(apps.rating)"""

EMBEDDED_MATCHES = _STORE_CTE_PREFIX + union_all(
    f"""
    SELECT '{name}' AS search_name, apps.id, apps.title, apps.rating, count(*) AS match_count,
           min(place) AS first_position
    FROM apps JOIN (
        SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY row_no) AS place FROM {table}
    ) item ON item.app_id = apps.id
    WHERE {condition} GROUP BY ALL"""
    for name, table, condition in (
        ("category", "links", "item.title = 'Trust and security'"),
        ("plan", "pricing_plans", "item.title = 'Premium Plan' AND price < 12.99"),
        (
            "review",
            "reviews",
            "author = 'Quillmoor Yarn Depot' AND apps.rating >= 5 AND NOT isnan(apps.rating)",
        ),
    )
)

# Store snapshots after each of the five commits

_ONBOARDING_ROWS = {
    "apps": "'app-new' AS id, 'Restock Bell' AS title, 0 AS reviews_count",
    "reviews": """'app-new' AS app_id, unnest(['Orlu Shop', 'Nevik Shop']) AS author,
        unnest([5, 4]) AS rating, top + unnest([1, 2]) AS row_no""",
    "apps_categories": "'app-new' AS app_id, first_category AS category_id",
    "key_benefits": "'app-new' AS app_id",
    "pricing_plans": "'app-new' AS app_id, 'plan-new' AS plan_id, 14.99::DOUBLE AS price",
    "pricing_plan_features": "'app-new' AS app_id, 'plan-new' AS plan_id",
}


def _table_version_cte(table: str, version: int) -> str:
    source_tables = {"apps": "given_apps", "reviews": "app_reviews"}
    query = "FROM " + source_tables.get(table, f"app_details WHERE sheet = '{table}'")
    if version >= 2 and table in _ONBOARDING_ROWS:
        query += f" UNION ALL BY NAME SELECT {_ONBOARDING_ROWS[table]} FROM facts WHERE is_accepted"
    if version >= 3 and table == "pricing_plans":
        query = f"SELECT * REPLACE (if(price > 0, price / 2, price) AS price) FROM ({query})"
    if version >= 4:
        deleted_ids_sql = "SELECT id FROM given_apps WHERE developer = 'Vantrixel Labs'"
        query = f"FROM ({query}) WHERE ({_APP_ID_EXPRESSIONS[table]} IN ({deleted_ids_sql})) IS NOT true"
    if version >= 5 and table == "reviews":
        query += f""" UNION ALL BY NAME
            SELECT top + 2 + rank() OVER (ORDER BY line_id) AS row_no, {_COLUMNS[table]}
            FROM {loaded_rows(table)}, facts"""
    return f"{table} AS ({query})"


METRICS_BY_VERSION = """
    WITH given_apps AS (FROM apps),
    facts AS (
        SELECT (SELECT coalesce(max(row_no), 0) FROM app_reviews) AS top,
               min(category_id) FILTER (sheet = 'categories') AS first_category,
               first_category IS NOT NULL AND NOT EXISTS (FROM apps WHERE id = 'app-new')
               AND count(*) FILTER (sheet = 'pricing_plans' AND plan_id = 'plan-new') = 0
               AS is_accepted
        FROM app_details)
""" + union_all(
    f"""
    WITH {", ".join(_table_version_cte(table, version) for table in _COLUMNS)}, {_LOOKUP_CTES}
    SELECT {version} AS version_no,
           {" + ".join(f"(SELECT count(*) FROM {table})" for table in _COLUMNS)} AS stored_rows,
           (SELECT coalesce(fsum(price), 0) FROM pricing_plans WHERE isfinite(price)) AS price_sum,
           (SELECT count(*) FROM ({_VIOLATIONS})) AS violations,
           (SELECT count(*) FROM ({_PREMIUM_APPS_QUERY})) AS premium_apps,
           (SELECT count(*) FROM ({AUTHOR_REVIEWS_OF_TOP_APPS.replace("app_reviews", "reviews")}))
           AS author_reviews,
           count(*) AS documents, count(*) FILTER (rating = 5) AS five_star_documents
    FROM {_latest_per_id_sql("reviews")}""" for version in range(1, 6)
)
