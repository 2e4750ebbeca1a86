"""Select the top-k, maximum or latest rows. Each task reduces its partition before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows in the given order, with a leading 1-based `position` column."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_of_copies(rows: DataFrame, copies: str, order: Order, k: int) -> DataFrame:
    """Apply `top_k` as if each row were repeated by the count in its `copies` column.

    This ranks the result of a many-to-many join from counts, without materializing the pairs.
    """
    top_df = rows.orderBy(*order).limit(k)
    repeats = F.array_repeat(F.lit(True), F.least(copies, F.lit(k)).cast("int"))
    return top_k(top_df.withColumn(copies, F.explode(repeats)).drop(copies), order, k)


def top_k_per_group(rows: DataFrame, group_col: str, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position` after the group column.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task shuffles at most
    `k` rows even for a very large group.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    other_cols = [name for name in rows.columns if name != group_col]
    return rows.select(group_col, position.alias("position"), *other_cols).filter(
        F.col("position") <= k
    )


def rows_at_max(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the column's maximum non-null value."""
    return rows.filter(F.col(column) == rows.agg(F.max(column)).scalar())


def latest_per_key(
    rows: DataFrame, key: str | Sequence[str], sequence_col: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest `sequence_col`.

    `aggregates` are computed over all rows of each key, and either add or replace columns.
    """
    keys = [key] if isinstance(key, str) else key
    latest = F.max_by(
        F.struct(*rows.drop(*keys, *aggregates).columns), sequence_col
    ).alias("_latest")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest, *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
    )
