"""Versioned layers: groups of named tables that are committed atomically.

A job writes each table to a new directory with Spark's built-in writers, then commits a small
version file that lists the directories of every table. Until that file exists, readers see the
previous version, so a job can fail at any point and be safely rerun. The file also records the
committed steps, so a restarted job can skip them.

    <layer>/<table>/load_id=<id>/part-...
    <layer>/_versions/<number>.json
    _releases/<number>.json

A release commits several layers atomically through one file that holds all their next versions.
A layer has one writer at a time. Superseded directories are retained so active readers can finish.
"""

import json
import logging
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strataweave.session import run_concurrently
from strataweave.sinks.catalog import LOAD_COLUMN, create_database, register_table
from strataweave.sinks.files import FileSystem, generate_unique_name
from strataweave.sinks.scratch import Scratch, get_checkpoint_dir

log = logging.getLogger(__name__)


class StoredTable(TypedDict):
    schema: str
    file_format: str
    loads: list[str]


class InputTable(TypedDict):
    """An external Parquet source, filtered by `condition` and projected to `columns`."""

    path: str
    schema: str
    condition: str
    columns: list[str]


@dataclass(frozen=True)
class Version:
    """The contents of a version file. `steps` maps each completed step to the version it committed.

    The loads of an `extended` table hold only the rows appended to its seed data. `inputs` records
    where the seed data is stored.
    """

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)
    report: dict[str, Any] = field(default_factory=dict)
    extended: list[str] = field(default_factory=list)
    inputs: dict[str, InputTable] = field(default_factory=dict)

    def parts(self, name: str) -> list[str]:
        """Return a table's part IDs, oldest first. An ID denotes the same rows in every version."""
        if name not in self.tables:
            return ["seed"]
        load_ids = self.tables[name]["loads"]
        return ["seed", *load_ids] if name in self.extended else load_ids


def _version_file_path(layer_location: str, version_number: int | str) -> str:
    return f"{layer_location}/_versions/{version_number}.json"


class Warehouse:
    """A directory of layers. Layer `refined` of `/lake/films` maps to database `films_refined`.

    The location defaults to a new directory under the cluster's checkpoint directory.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        location = (
            location
            or f"{get_checkpoint_dir(spark)}/warehouse_{generate_unique_name()}"
        )
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.absolute(location)
        self.name = re.sub(r"[^a-z0-9]", "_", self.location.rsplit("/", 1)[-1].lower())

    def database(self, layer_name: str) -> str:
        """Return the layer's database name in the Spark catalog."""
        return f"{self.name}_{layer_name}"

    def has_layer(self, name: str) -> bool:
        """Return whether the layer has at least one committed version."""
        self._finish_release()
        return self.files.exists(_version_file_path(f"{self.location}/{name}", 1))

    def layer(self, name: str, seed: Mapping[str, DataFrame] | None = None) -> "Layer":
        """Open a layer, creating it if it does not exist.

        `seed` holds its initial tables. Each is read in place until it is overwritten.
        """
        self._finish_release()
        return Layer(
            self.spark, f"{self.location}/{name}", self.database(name), seed or {}
        )

    @contextmanager
    def release(self, layer_names: Sequence[str]) -> Iterator[dict[str, "Draft"]]:
        """Stage writes to several layers and commit them atomically."""
        drafts = {name: Draft(self.layer(name)) for name in layer_names}
        with ExitStack() as stack:
            yield {name: stack.enter_context(draft) for name, draft in drafts.items()}
        changed_drafts = {
            name: draft for name, draft in drafts.items() if draft.has_changes()
        }
        if changed_drafts:
            versions = {
                name: asdict(draft.as_version())
                for name, draft in changed_drafts.items()
            }
            for name, version in versions.items():
                if self.files.exists(
                    _version_file_path(f"{self.location}/{name}", version["number"])
                ):
                    raise FileExistsError(
                        f"another writer has published {name} meanwhile"
                    )
            release_number = self.files.count_matching(self._release_file("*")) + 1
            self.files.create_text(
                self._release_file(release_number), json.dumps(versions)
            )
            self._finish_release()
            for draft in changed_drafts.values():
                draft.layer.adopt(draft)

    def _finish_release(self) -> None:
        """Write any missing version files for the layers in the latest release."""
        if release_number := self.files.count_matching(self._release_file("*")):
            versions = json.loads(
                self.files.read_text(self._release_file(release_number))
            )
            for name, version in versions.items():
                path = _version_file_path(f"{self.location}/{name}", version["number"])
                if not self.files.exists(path):
                    with suppress(FileExistsError):
                        self.files.create_text(path, json.dumps(version, indent=1))

    def _release_file(self, release_number: int | str) -> str:
        return f"{self.location}/_releases/{release_number}.json"


class Layer:
    """The committed tables of one layer, also registered in a Spark catalog database."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str,
        seed: Mapping[str, DataFrame],
    ):
        self.spark = spark
        self.location = location
        self.database = database
        self.seed = seed
        self.files = FileSystem(spark, location)
        self.current = self.version(
            self.files.count_matching(_version_file_path(location, "*"))
        )
        self.inputs = self.current.inputs
        create_database(spark, database, location)
        self._name_tables(list(self.current.tables))

    def __contains__(self, name: str) -> bool:
        """Return whether the table has been written. Seed-only tables do not count."""
        return name in self.current.tables

    @property
    def label(self) -> str:
        """An identifier for the current version, used as a step name by downstream layers."""
        return f"{self.database} version {self.current.number}"

    def start_from(self, inputs: Mapping[str, InputTable]) -> None:
        """Seed the layer from external files. The inputs cannot change once committed."""
        self.inputs = self.inputs or dict(inputs)

    def seed_of(self, name: str) -> DataFrame:
        """Return a table's seed data."""
        if not (source := self.inputs.get(name)):
            return self.seed[name]
        df = self.spark.read.schema(source["schema"]).parquet(source["path"])
        return df.filter(source["condition"]).select(*source["columns"])

    def has_finished(self, step: str) -> bool:
        return step in self.current.steps

    def last_step_was(self, step: str) -> bool:
        """Return whether the step committed the current version."""
        return self.current.steps.get(step) == self.current.number

    def version(self, number: int) -> Version:
        """Load a committed version. Version 0 is the layer before any writes."""
        if number == 0:
            return Version()
        return Version(
            **json.loads(
                self.files.read_text(_version_file_path(self.location, number))
            )
        )

    def table(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a table as of the given version, defaulting to the current one."""
        version = version or self.current
        if name not in version.tables:
            return self.seed_of(name)
        df = self.read(name, version.tables[name])
        if name in version.extended:
            return self.seed_of(name).to(df.schema).unionByName(df)
        return df

    def tables(self, version: Version | None = None) -> dict[str, DataFrame]:
        """Return a consistent snapshot of all tables."""
        table_names = [*self.seed, *self.inputs, *(version or self.current).tables]
        return {name: self.table(name, version) for name in dict.fromkeys(table_names)}

    def loads(self, name: str) -> list[DataFrame]:
        """Return one DataFrame per load of a written table, oldest first."""
        metadata = self.current.tables[name]
        return [
            self.read(name, metadata | {"loads": [load_id]})
            for load_id in metadata["loads"]
        ]

    def read(self, name: str, metadata: StoredTable) -> DataFrame:
        """Read the table's loads that are listed in `metadata`."""
        paths = [
            f"{self.location}/{name}/{LOAD_COLUMN}={load_id}"
            for load_id in metadata["loads"]
        ]
        return (
            self.spark.read.schema(metadata["schema"])
            .format(metadata["file_format"])
            .load(paths)
        )

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view in this layer. The query is evaluated on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")
        return self.spark.table(f"{self.database}.{name}")

    @contextmanager
    def draft(self, step: str | None = None) -> Iterator["Draft"]:
        """Stage writes and commit them atomically when the block exits without an error."""
        with Draft(self, step) as draft:
            yield draft
        if draft.has_changes():
            version = draft.as_version()
            version_json = json.dumps(asdict(version), indent=1)
            self.files.create_text(
                _version_file_path(self.location, version.number), version_json
            )
            self.adopt(draft)

    def adopt(self, draft: "Draft") -> None:
        """Make a newly committed draft the current version and register its tables."""
        self.current = draft.as_version()
        self._name_tables(list(draft.written))
        log.info(
            "%s: wrote %s %s", self.label, sorted(draft.written), draft.report or ""
        )

    def _name_tables(self, table_names: list[str]) -> None:
        """Register tables in the catalog.

        Seed data is not in the catalog, so rows appended to it are registered as `<table>_added`.
        """

        def register(name: str) -> None:
            registered_name = f"{name}_added" if name in self.current.extended else name
            qualified_name = f"{self.database}.{registered_name}"
            path = f"{self.location}/{name}"
            register_table(
                self.spark, qualified_name, folder=path, **self.current.tables[name]
            )

        run_concurrently(self.spark, register, table_names)


class Draft:
    """The uncommitted next version of a layer. `report` is committed along with it.

    If the `with` block raises an error, all staged writes are rolled back.
    """

    def __init__(self, layer: Layer, step: str | None = None):
        self.layer = layer
        self.step = step
        self.written: dict[str, StoredTable] = {}
        self.report: dict[str, Any] = {}
        self._extended = set(layer.current.extended)
        self._folders: list[str] = []
        self._cleanup = ExitStack()

    def __enter__(self) -> "Draft":
        return self

    def __exit__(
        self, kind: type | None, exc: BaseException | None, traceback: object
    ) -> None:
        self._cleanup.close()
        if isinstance(exc, Exception):
            self.discard()

    @cached_property
    def scratch(self) -> Scratch:
        """Temporary storage for intermediate tables, cleaned up when the draft exits."""
        return self._cleanup.enter_context(Scratch(self.layer.spark))

    @property
    def label(self) -> str:
        """The label the layer will have once the draft is committed."""
        return f"{self.layer.database} version {self.layer.current.number + 1}"

    def has_changes(self) -> bool:
        return bool(self.written or self.step)

    def as_version(self) -> Version:
        """Build the version that committing the draft now would produce."""
        current = self.layer.current
        number = self.layer.current.number + 1
        steps = current.steps | ({self.step: number} if self.step else {})
        tables = current.tables | self.written
        extended = sorted(self._extended)
        return Version(number, tables, steps, self.report, extended, self.layer.inputs)

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        **options: str,
    ) -> dict[str, DataFrame]:
        """Overwrite the tables and return DataFrames backed by the written files.

        `options` are Spark writer options for the format, such as `compression`.
        """

        def overwrite_table(name: str) -> DataFrame:
            return self._write(
                name, tables[name], file_format, earlier_loads=[], **options
            )

        self._extended.difference_update(tables)
        return run_concurrently(self.layer.spark, overwrite_table, list(tables))

    def append(
        self, tables: Mapping[str, DataFrame], superseded: Collection[str] = ()
    ) -> dict[str, DataFrame]:
        """Append rows without rewriting stored or seed data, and return the appended rows.

        Missing tables are created. Columns are matched by name and cast to the stored type; a
        column missing on either side is null there. `superseded` loads are dropped from the tables.
        """

        def append_table(name: str) -> DataFrame:
            schema, file_format, load_ids = StructType(), "parquet", []
            if metadata := self.written.get(name) or self.layer.current.tables.get(
                name
            ):
                schema, file_format = (
                    StructType.fromDDL(metadata["schema"]),
                    metadata["file_format"],
                )
                load_ids = [
                    load_id
                    for load_id in metadata["loads"]
                    if load_id not in superseded
                ]
            elif name in self.layer.seed or name in self.layer.inputs:
                schema = self.layer.seed_of(name).schema.toNullable()
                self._extended.add(name)
            new_cols = [
                column
                for column in tables[name].schema
                if column.name not in schema.names
            ]
            aligned_df = tables[name].to(StructType(schema.fields + new_cols))
            return self._write(name, aligned_df, file_format, load_ids)

        return run_concurrently(self.layer.spark, append_table, list(tables))

    def discard(self) -> None:
        """Roll back the draft by deleting everything it has written."""
        while self._folders:
            self.layer.files.discard(self._folders.pop())
        self.written.clear()
        self._extended = set(self.layer.current.extended)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        earlier_loads: list[str],
        **options: str,
    ) -> DataFrame:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"{name!r} is not a table name of small letters, digits and _"
            )
        prefix = f"{self.layer.location}/{name}/{LOAD_COLUMN}="
        load_dir = self.layer.files.new_folder(prefix)
        self._folders.append(load_dir)
        rows.write.format(file_format).option("ignoreNullFields", True).save(
            load_dir, **options
        )
        load_metadata = StoredTable(
            schema=rows.schema.toNullable().toDDL(),
            file_format=file_format,
            loads=[load_dir.removeprefix(prefix)],
        )
        self.written[name] = load_metadata | {
            "loads": earlier_loads + load_metadata["loads"]
        }
        return self.layer.read(name, load_metadata)
