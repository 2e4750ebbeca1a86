"""DuckDB reference queries for testing each stream's output after all input is processed."""

from strataweave.plans.appstore.duckdb_sql import REVIEW_ID
from strataweave.sources.duckdb_sql import data_lines

CREDITED_CHARACTERS = f"""
    SELECT line_id, generate_subscripts(items, 1)::INT AS position, f[1] AS tconst, f[3] AS nconst,
           unnest(items) AS characters
    FROM (SELECT *, coalesce(string_split(translate(f[6], '"[]', ''), ','), [NULL]) AS items
          FROM {data_lines('title_principals')} WHERE reason IS NULL)"""

LATEST_REVIEWS = f"""
    SELECT {REVIEW_ID} AS id, *, count(*) OVER (PARTITION BY id) AS versions
    FROM app_reviews WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)"""

MONTHLY_REVIEWS = """
    SELECT app_id, date_trunc('month', posted_at)::DATE AS month_start, count(*) AS review_count,
           avg(rating) AS mean_rating
    FROM app_reviews WHERE app_id IN (SELECT id FROM apps) GROUP BY ALL"""
