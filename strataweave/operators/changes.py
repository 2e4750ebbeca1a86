"""Inserts, updates and deletes as transformations that return new tables without mutating inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.operators.census import Tables, union_all
from strataweave.operators.integrity import ForeignKey
from strataweave.operators.joins import (
    lookup_join,
    split_by_match,
    semi_join,
    anti_join,
)
from strataweave.operators.sizes import fits_broadcast


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.sql("VALUES (1)")


def typed_values(target_df: DataFrame, values: Mapping[str, Any]) -> dict[str, Column]:
    """Cast each value to its column's type. Raise ValueError if a literal cannot be cast."""
    if unknown_cols := sorted(set(values) - set(target_df.columns)):
        raise ValueError(f"the table has no column {', '.join(unknown_cols)}")
    schema = target_df.schema
    literal_cols = [
        name for name, value in values.items() if not isinstance(value, Column | None)
    ]
    cast_exprs = (
        F.lit(values[name]).try_cast(schema[name].dataType) for name in literal_cols
    )
    cast_failed = _single_row_df(target_df).select(*map(F.isnull, cast_exprs)).first()
    if invalid := {
        name: values[name] for name, failed in zip(literal_cols, cast_failed) if failed
    }:
        raise ValueError(f"these values do not fit their columns: {invalid}")
    return {
        name: F.lit(value).cast(schema[name].dataType) for name, value in values.items()
    }


def records_to_df(
    target_df: DataFrame, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Convert literal records to a DataFrame with the target schema. Omitted columns are null."""
    records_df = union_all(
        _single_row_df(target_df).select(
            *(
                value.alias(name)
                for name, value in typed_values(target_df, record).items()
            )
        )
        for record in records
    )
    return records_df.to(target_df.schema.toNullable())


@dataclass(frozen=True)
class Statement:
    """One step of a change set, with the rows that it inserted, updated or deleted."""

    kind: str
    table: str
    affected: DataFrame


class ChangeSet:
    """Statements applied in order to a set of tables, each seeing the results of earlier ones.

    Nothing is written to storage. Rows for which a condition evaluates to null are left unchanged.
    """

    def __init__(self, tables: Tables):
        self.tables = dict(tables)
        self._original = dict(tables)
        self.statements: list[Statement] = []

    def insert(
        self,
        table: str,
        rows: DataFrame | Sequence[Mapping[str, Any]],
        unless_taken: str | None = None,
    ) -> None:
        """Insert rows, skipping any whose `unless_taken` key exists. Omitted columns are null."""
        target_df = existing_df = self.tables[table]
        if not isinstance(rows, DataFrame):
            rows = records_to_df(target_df, rows)
        if unless_taken:
            if fits_broadcast(rows):
                # Filter the target to the few incoming keys to avoid shuffling all existing keys.
                existing_df = semi_join(target_df, rows, unless_taken)
            rows = anti_join(rows, existing_df, unless_taken)
        rows = rows.to(target_df.schema.toNullable())
        self._record("insert", table, rows, target_df.unionByName(rows))

    def update(
        self, table: str, values: Mapping[str, Any], where: Column | None = None
    ) -> None:
        """Set columns to literals or to expressions evaluated against the pre-update row."""
        target_df = self.tables[table]
        where = F.lit(True) if where is None else where
        assignments = {
            name: F.when(where, value).otherwise(F.col(name))
            for name, value in typed_values(target_df, values).items()
        }
        self._record(
            "update", table, target_df.filter(where), target_df.withColumns(assignments)
        )

    def update_from(self, table: str, source_df: DataFrame, key: str) -> None:
        """Update matching rows from the non-key columns of `source_df`, which has unique keys."""
        target_df = self.tables[table]
        value_cols = [name for name in source_df.columns if name != key]
        updates = source_df.select(key, F.struct(*value_cols).alias("_new"))
        joined_df = lookup_join(
            target_df, updates, key, "left", keys_like=self._original[table]
        )
        is_match = F.isnotnull("_new")
        assignments = {
            name: F.when(is_match, F.col("_new")[name]).otherwise(F.col(name))
            for name in value_cols
        }
        result_df = joined_df.withColumns(assignments).to(target_df.schema.toNullable())
        self._record(
            "update", table, joined_df.filter(is_match).drop("_new"), result_df
        )

    def delete(
        self, table: str, where: Column, cascade: Sequence[ForeignKey] = ()
    ) -> None:
        """Delete matching rows, cascading through the acyclic foreign keys in `cascade`."""
        target_df = self.tables[table]
        self._remove(
            table,
            target_df.filter(where),
            target_df.filter(~where.eqNullSafe(True)),
            cascade,
        )

    def inserted(self, table: str) -> DataFrame | None:
        """Return all rows inserted into the table, or None if it had no insert statements."""
        dfs = [
            s.affected
            for s in self.statements
            if (s.kind, s.table) == ("insert", table)
        ]
        return union_all(dfs) if dfs else None

    def _remove(
        self,
        table: str,
        deleted_df: DataFrame,
        remaining_df: DataFrame,
        cascade: Sequence[ForeignKey],
    ) -> None:
        self._record("delete", table, deleted_df, remaining_df)
        for fk in cascade:
            if fk.parent == table:
                deleted_keys = fk.parent_keys(deleted_df)
                matched_df, unmatched_df = split_by_match(
                    self.tables[fk.table], deleted_keys, fk.column
                )
                self._remove(
                    fk.table, matched_df, unmatched_df, [k for k in cascade if k != fk]
                )

    def _record(
        self, kind: str, table: str, affected_df: DataFrame, result_df: DataFrame
    ) -> None:
        self.statements.append(Statement(kind, table, affected_df))
        self.tables[table] = result_df


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows on a key that is unique on both sides. No rows are deleted.

    `outcome` is 'inserted', 'updated', 'unchanged' (identical in source and target) or 'kept' (not
    in the source).
    """
    value_struct = F.struct(*(name for name in target_df.columns if name != key))
    old, new = F.col("_old"), F.col("_new")
    outcome = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(new.eqNullSafe(old), "unchanged")
        .otherwise("updated")
    )
    return (
        target_df.select(key, value_struct.alias("_old"))
        .join(source_df.select(key, value_struct.alias("_new")), key, "full")
        .select(key, F.coalesce(new, old).alias("_row"), outcome.alias("outcome"))
        .select(key, "_row.*", "outcome")
    )
