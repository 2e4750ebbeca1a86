"""Shared SQL helpers for the DuckDB reference queries used to test each package's jobs."""

from collections.abc import Iterable

# Aggregate expression that counts nulls across all columns.
NULL_CELLS = """
    coalesce(sum(len([UNPACK(COLUMNS(*)::VARCHAR)]) - list_count([UNPACK(COLUMNS(*)::VARCHAR)])),
             0)::BIGINT AS null_cells"""


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def top_n_sql(query: str, order_by: str, limit: int) -> str:
    """Build SQL for the top `limit` rows of a query, with `position` as the first column."""
    return f"""
        SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS position, * FROM ({query})
        QUALIFY position <= {limit}"""


def top_n_per_group_sql(group_key: str, query: str, order_by: str, limit: int) -> str:
    """Build SQL for the top `limit` rows per group, with the group key and `position` first."""
    return f"""
        SELECT {group_key},
               (row_number() OVER (PARTITION BY {group_key} ORDER BY {order_by}))::INT AS position,
               * EXCLUDE ({group_key})
        FROM ({query})
        QUALIFY position <= {limit}"""
