"""Key audits and integrity constraints that report their violations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.operators.census import Tables, union_all
from strataweave.operators.joins import semi_join, anti_join


class IntegrityError(ValueError):
    """Raised when data violates a constraint that must hold before it is published."""


def _row_weight(df: DataFrame) -> Column:
    """Return the number of rows each row represents: `copies` if that column exists, else 1."""
    return F.col("copies") if "copies" in df.columns else F.lit(1)


def count_rows_per_key(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` of each `key_value`, including null, grouped by `group_cols`.

    Rows are weighted by the `copies` column if it exists.
    """
    grouped = df.groupBy(*group_cols, F.col(key).alias("key_value"))
    return grouped.agg(F.sum(_row_weight(df)).alias("row_count"))


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its number of `copies`. Nulls compare as equal."""
    return (
        df.groupBy(*df.columns).agg(F.count("*").alias("copies")).filter("copies > 1")
    )


def find_conflicting_values(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return non-null keys with multiple distinct values, counting `variants` and `occurrences`."""
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key, value_col)
        .count()
        .groupBy(key)
        .agg(F.count("*").alias("variants"), F.sum("count").alias("occurrences"))
        .filter("variants > 1")
    )


@dataclass(frozen=True)
class Constraint:
    """Base class for constraints on a single column of a table."""

    table: str
    column: str

    def violations(self, tables: Tables, among: DataFrame | None = None) -> DataFrame:
        """Return the violations in the whole table, or only in the subset `among` if given."""
        raise NotImplementedError

    def _rows(self, tables: Tables, among: DataFrame | None) -> DataFrame:
        return tables[self.table] if among is None else among

    def __str__(self) -> str:
        return f"{type(self).__name__}({', '.join(vars(self).values())})"


@dataclass(frozen=True)
class NotNull(Constraint):
    """The column must not contain nulls."""

    def violations(self, tables: Tables, among: DataFrame | None = None) -> DataFrame:
        """Return the rows where the column is null."""
        return self._rows(tables, among).filter(F.isnull(self.column))


@dataclass(frozen=True)
class Unique(Constraint):
    """The non-null values of the column must be unique."""

    def violations(self, tables: Tables, among: DataFrame | None = None) -> DataFrame:
        """Return each duplicated value with its number of `copies`."""
        values = tables[self.table].select(self.column).filter(F.isnotnull(self.column))
        return find_duplicate_rows(
            values if among is None else semi_join(values, among, self.column)
        )


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """Every non-null value of the column must exist in the referenced parent column."""

    parent: str
    parent_column: str

    def parent_keys(self, parent_df: DataFrame) -> DataFrame:
        """Select the parent key column, aliased to the child column's name."""
        return parent_df.select(F.col(self.parent_column).alias(self.column))

    def violations(self, tables: Tables, among: DataFrame | None = None) -> DataFrame:
        """Return the orphan rows, whose non-null key has no matching parent."""
        non_null_df = self._rows(tables, among).filter(F.isnotnull(self.column))
        return anti_join(
            non_null_df, self.parent_keys(tables[self.parent]), self.column
        )


def count_foreign_key_matches(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    preaggregated: Tables | None = None,
) -> DataFrame:
    """Count the null, matched and orphan child rows for each foreign key.

    `preaggregated` may supply aggregated child tables, with a subset of their columns and `copies`.
    """
    keys_by_parent: dict[tuple[str, str], list[ForeignKey]] = {}
    for fk in foreign_keys:
        keys_by_parent.setdefault((fk.parent, fk.parent_column), []).append(fk)
    return union_all(
        _count_matches_for_parent(tables, keys, preaggregated or {})
        for keys in keys_by_parent.values()
    )


def _count_matches_for_parent(
    tables: Tables, keys: Sequence[ForeignKey], preaggregated: Tables
) -> DataFrame:
    """Match a parent and all its children in one aggregation, so hot keys reduce to counts."""

    def select_key_values(table: str, column: str, side: int) -> DataFrame:
        is_preaggregated = (
            table in preaggregated and column in preaggregated[table].columns
        )
        df = preaggregated[table] if is_preaggregated else tables[table]
        return df.select(column, F.lit(side), _row_weight(df)).toDF(
            "value", "side", "copies"
        )

    parent_df = select_key_values(keys[0].parent, keys[0].parent_column, -1)
    child_dfs = [
        select_key_values(fk.table, fk.column, side) for side, fk in enumerate(keys)
    ]
    sides = range(len(keys))
    counts = [
        F.expr(f"sum(copies) FILTER (WHERE side = {side}) AS rows_{side}")
        for side in sides
    ]
    value_counts = (
        union_all([parent_df, *child_dfs])
        .groupBy("value")
        .agg((F.min("side") < 0).alias("in_parent"), *counts)
    )
    conditions = {
        "child_rows": "true",
        "null_rows": "value IS NULL",
        "matched_rows": "value IS NOT NULL AND in_parent",
        "orphan_rows": "value IS NOT NULL AND NOT in_parent",
    }
    reports = [
        F.struct(
            F.lit(fk.table).alias("child_table"),
            F.lit(fk.column).alias("child_column"),
            *(
                F.expr(
                    f"zeroifnull(sum(rows_{side}) FILTER (WHERE {condition})) AS {name}"
                )
                for name, condition in conditions.items()
            ),
        )
        for side, fk in enumerate(keys)
    ]
    return value_counts.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )
