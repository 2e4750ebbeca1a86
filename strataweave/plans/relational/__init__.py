"""Jobs that import, modify and join operational database tables."""

from strataweave.plans.relational.orders import customers_by_nation, edit_table_rows

__all__ = [
    "customers_by_nation",
    "edit_table_rows",
]
