"""Row counts and column sums across multiple tables in a single Spark job."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]
RowFilters = Mapping[str, Callable[[DataFrame], DataFrame]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(tables: Tables, label_col: str = "table_name") -> DataFrame:
    """Union the tables, prepending `label_col` with the name of each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def sum_columns(tables: Tables, label_col: str = "table_name") -> DataFrame:
    """Return one row per table with the sum of each column, or zeros for an empty table."""
    labelled_df = union_with_label(tables, label_col)
    names_df = labelled_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias(label_col)
    )
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in labelled_df.columns[1:]
    ]
    return union_all([labelled_df, names_df]).groupBy(label_col).agg(*sum_exprs)


def count_rows(label_col: str = "table_name", **tables_by_column: Tables) -> DataFrame:
    """Return one row per table name, with a row count column for each keyword argument."""
    indicator_dfs: dict[str, list[DataFrame]] = {}
    for column, tables in tables_by_column.items():
        for name, df in tables.items():
            indicator_dfs.setdefault(name, []).append(df.select(F.lit(1).alias(column)))
    counts_df = sum_columns(
        {name: union_all(dfs) for name, dfs in indicator_dfs.items()}, label_col
    )
    return counts_df.select(label_col, *tables_by_column)


def row_counts(tables: Tables) -> dict[str, int]:
    """Return the row count of each table."""
    return dict(count_rows(rows=tables).collect()) if tables else {}


def count_changes(
    before: Tables, after: Tables, diff_filters: RowFilters | None = None
) -> DataFrame:
    """Count `rows_before`, `rows_removed`, `rows_added` and `rows_after` per table, as multisets.

    `diff_filters` maps a table name to a filter selecting the rows that may have changed; all other
    rows must be identical in both versions. Every row is counted, but only the selected rows are
    shuffled for comparison.
    """

    def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        combined_df = union_with_label(
            {"before": before_df, "after": after_df}, "_side"
        )
        old_count, new_count = (
            F.count_if(F.col("_side") == side) for side in ("before", "after")
        )
        counts = {
            "rows_before": old_count,
            "rows_removed": old_count - F.least(old_count, new_count),
            "rows_added": new_count - F.least(old_count, new_count),
            "rows_after": new_count,
        }
        grouped = combined_df.groupBy(*combined_df.columns[1:])
        return grouped.agg(
            *(count.alias(label) for label, count in counts.items())
        ).select(*counts)

    def build_partial_counts(name: str) -> DataFrame:
        if not (row_filter := (diff_filters or {}).get(name)):
            return diff_rows(before[name], after[name])
        diff_df = diff_rows(row_filter(before[name]), row_filter(after[name]))
        before_df = before[name].select(F.lit(1).alias("rows_before"))
        after_df = after[name].select(F.lit(1).alias("rows_after"))
        return union_all(
            [before_df, diff_df.select("rows_removed", "rows_added"), after_df]
        )

    return sum_columns({name: build_partial_counts(name) for name in after})


def null_cells(df: DataFrame) -> Column:
    """Return an expression that counts the null values in each row of `df`."""
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return reduce(operator.add, (F.isnull(name).cast("int") for name in quoted_cols))
