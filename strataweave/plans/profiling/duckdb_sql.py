"""Naive DuckDB reference query that computes the expected results for delivery validation tests."""

from strataweave.plans.duckdb_sql import union_all
from strataweave.sources.duckdb_sql import DELIMITED_FEEDS, data_lines

BAD_LINES = union_all(f"""
    SELECT line_id, feed, file_name, line_no, line, reason,
           if(reason = 'bad_value', malformed, NULL) AS bad_field
    FROM {data_lines(feed)} WHERE reason IS NOT NULL""" for feed in DELIMITED_FEEDS)
