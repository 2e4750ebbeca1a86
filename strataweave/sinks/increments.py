"""Incremental loads that keep a table in sync with its source files, tracked per file."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from strataweave.session import create_local_df
from strataweave.sinks.files import FileSystem
from strataweave.sinks.layers import Draft

_LEDGER_SCHEMA = "source string, path string, stamp string, load string"


def append_new_files(
    draft: Draft,
    name: str,
    location: str,
    read_files: Callable[[Sequence[str]], DataFrame],
) -> DataFrame | None:
    """Load new files at a location with `read_files`, then append and return the resulting rows.

    The ledger table `<name>_sources` records each file's load ID. If a file has since been modified
    or deleted, its load is dropped from the table and that load's remaining files are reprocessed.
    The table therefore holds the rows of each current file exactly once, alongside rows from any
    other locations. Return None if nothing has changed.
    """
    layer = draft.layer
    ledger_table = f"{name}_sources"
    fs = FileSystem(layer.spark, location)
    source = fs.absolute(location)
    current_files = {
        file.path: file for file in fs.listing(location) if not file.is_hidden
    }
    loads = layer.current.tables[name]["loads"] if name in layer else []
    # If another job has replaced the table, the loads in the ledger are no longer part of it.
    ledger_entries = (
        layer.table(ledger_table).collect() if ledger_table in layer else []
    )
    active_entries = [row for row in ledger_entries if row.load in loads]

    fingerprints = {path: file.stamp for path, file in current_files.items()} or {
        source: "no files"
    }
    stale_loads = {
        r.load
        for r in active_entries
        if r.source == source and fingerprints.get(r.path) != r.stamp
    }
    valid_entries = [row for row in active_entries if row.load not in stale_loads]
    if not (
        pending_paths := sorted(
            fingerprints.keys() - {row.path for row in valid_entries}
        )
    ):
        return None

    df = read_files(
        [current_files[path].pattern for path in pending_paths if path in current_files]
    )
    appended = draft.append({name: df}, superseded=stale_loads)[name]
    new_entries = [
        (source, path, fingerprints[path], draft.written[name]["loads"][-1])
        for path in pending_paths
    ]
    draft.replace(
        {
            ledger_table: create_local_df(
                layer.spark, valid_entries + new_entries, _LEDGER_SCHEMA
            ).coalesce(1)
        }
    )
    return appended
