"""Validate change sets and commit them to a layer atomically and idempotently."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import functions as F

from strataweave.operators.census import Tables, row_counts, sum_columns, union_all
from strataweave.operators.changes import ChangeSet
from strataweave.operators.integrity import Constraint
from strataweave.sinks.layers import Draft, Layer


@dataclass(frozen=True)
class Commit:
    """The outcome of a change set, persisted across restarts."""

    layer: Layer
    number: int

    @property
    def report(self) -> dict[str, Any]:
        """The `committed` flag, affected row counts for the `statements`, and any `violations`."""
        return self.layer.version(self.number).report

    @property
    def before(self) -> Tables:
        return self.layer.tables(self.layer.version(self.number - 1))

    @property
    def after(self) -> Tables:
        return self.layer.tables(self.layer.version(self.number))


def commit_changes(
    layer: Layer,
    change_id: str,
    add_statements: Callable[[ChangeSet], None],
    constraints: Sequence[Constraint] = (),
    new_row_constraints: Sequence[Constraint] = (),
) -> Commit:
    """Build a change set with `add_statements` and apply it atomically.

    The change set is rejected unless all resulting rows satisfy `constraints` and inserted rows
    satisfy `new_row_constraints`. Repeating a `change_id` returns its original outcome.
    """
    if not layer.has_finished(change_id):
        changes = ChangeSet(layer.tables())
        add_statements(changes)
        violations = {
            str(rule): rule.violations(changes.tables) for rule in constraints
        }
        for rule in new_row_constraints:
            if (inserted := changes.inserted(rule.table)) is not None:
                violations.setdefault(
                    str(rule), rule.violations(changes.tables, among=inserted)
                )
        violation_counts = {
            rule: count for rule, count in row_counts(violations).items() if count
        }
        with layer.draft(change_id) as draft:
            rewritten = {} if violation_counts else _write(draft, changes)
            statements = _count_affected_rows(changes, layer, rewritten)
            draft.report = {
                "committed": not violation_counts,
                "violations": violation_counts,
                "statements": statements,
            }
    return Commit(layer, layer.current.steps[change_id])


def _write(draft: Draft, changes: ChangeSet) -> Tables:
    """Write the changes and return the rewritten tables. Insert-only tables keep their files."""
    rewritten = {
        statement.table
        for statement in changes.statements
        if statement.kind != "insert"
    }
    insert_only = {statement.table for statement in changes.statements} - rewritten
    draft.append({table: changes.inserted(table) for table in insert_only})
    return draft.replace({table: changes.tables[table] for table in rewritten})


def _count_affected_rows(
    changes: ChangeSet, layer: Layer, rewritten: Tables
) -> list[dict[str, Any]]:
    """Count the rows affected by each statement.

    When a rewritten table's only statement is a delete, use the difference between its old and new
    row counts. This avoids recomputing the joins of a cascading delete.
    """
    statement_counts = Counter(statement.table for statement in changes.statements)
    row_deltas = {}
    for index, statement in enumerate(changes.statements):
        table, signed_dfs = statement.table, [(statement.affected, 1)]
        if (
            statement.kind == "delete"
            and statement_counts[table] == 1
            and table in rewritten
        ):
            signed_dfs = [(layer.table(table), 1), (rewritten[table], -1)]
        row_deltas[str(index)] = union_all(
            df.select(F.lit(sign).alias("rows")) for df, sign in signed_dfs
        )
    counts = dict(sum_columns(row_deltas).collect()) if row_deltas else {}
    return [
        {"kind": statement.kind, "table": statement.table, "rows": counts[index]}
        for index, statement in zip(row_deltas, changes.statements)
    ]
