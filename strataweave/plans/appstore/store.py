"""Schemas, foreign keys and loaders for the seven app store tables."""

from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strataweave.operators.census import (
    Tables,
    count_rows,
    row_counts,
    sum_columns,
    union_all,
)
from strataweave.operators.integrity import ForeignKey
from strataweave.session import run_concurrently
from strataweave.sinks.files import FileSystem
from strataweave.sinks.layers import InputTable, Layer, Version, Warehouse
from strataweave.sources.records import with_file_order_position, read_csv_records
from strataweave.sources.tables import (
    SCHEMAS,
    SHEETS,
    parse_column_types,
    read_table,
    select_sheet,
    table_path,
)

STORE_LAYER = "app_store"
STORE_SCHEMAS = {
    "apps": SCHEMAS["apps"],
    "reviews": SCHEMAS["app_reviews"],
    **SHEETS["app_details"],
}
# The other five tables are sheets of `app_details`.
_SOURCE_TABLE_NAMES = {"apps": "apps", "reviews": "app_reviews"}

REVIEW_APP_FOREIGN_KEY = ForeignKey("reviews", "app_id", "apps", "id")
APP_FOREIGN_KEYS = (
    REVIEW_APP_FOREIGN_KEY,
    ForeignKey("apps_categories", "app_id", "apps", "id"),
    ForeignKey("key_benefits", "app_id", "apps", "id"),
    ForeignKey("pricing_plans", "app_id", "apps", "id"),
    ForeignKey("pricing_plan_features", "app_id", "apps", "id"),
)
FOREIGN_KEYS = (
    *APP_FOREIGN_KEYS,
    ForeignKey("apps_categories", "category_id", "categories", "category_id"),
    ForeignKey("pricing_plan_features", "plan_id", "pricing_plans", "plan_id"),
)


def open_store(spark: SparkSession, data_dir: str, output_dir: str | None) -> Layer:
    """Open the writable store, initialized from input that is read in place and never modified."""
    input_dir = FileSystem(spark, data_dir).absolute(data_dir)

    def build_input_table(name: str) -> InputTable:
        table = _SOURCE_TABLE_NAMES.get(name, "app_details")
        return InputTable(
            path=table_path(input_dir, table),
            schema=SCHEMAS[table],
            condition=f"sheet = '{name}'" if table in SHEETS else "true",
            columns=list(parse_column_types(STORE_SCHEMAS[name])),
        )

    store = Warehouse(spark, output_dir).layer(STORE_LAYER)
    store.start_from({name: build_input_table(name) for name in STORE_SCHEMAS})
    return store


def read_committed_tables(
    store: Layer, version: Version | None = None
) -> dict[str, DataFrame]:
    """Read all seven tables at one version of the store, excluding load metadata columns."""
    schemas = STORE_SCHEMAS.items()
    return {
        name: store.table(name, version).select(*parse_column_types(schema))
        for name, schema in schemas
    }


def read_appended_rows(
    store: Layer, from_version: Version, to_version: Version
) -> dict[str, DataFrame]:
    """Read the rows appended to each table between two versions, skipping rewritten tables."""
    appended = {}
    for name, schema in STORE_SCHEMAS.items():
        parts_before = from_version.parts(name)
        parts_after = to_version.parts(name)
        if parts_after[: len(parts_before)] == parts_before and (
            new_loads := parts_after[len(parts_before) :]
        ):
            df = store.read(name, to_version.tables[name] | {"loads": new_loads})
            appended[name] = df.select(*parse_column_types(schema))
    return appended


def read_store_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables, or all seven by default. A warehouse is read at its latest commit."""
    if (warehouse := Warehouse(spark, data_dir)).has_layer(STORE_LAYER):
        return read_committed_tables(warehouse.layer(STORE_LAYER))
    read = cache(partial(read_table, spark, data_dir))
    return {
        name: (
            read(_SOURCE_TABLE_NAMES[name])
            if name in _SOURCE_TABLE_NAMES
            else select_sheet(read("app_details"), name)
        )
        for name in names or STORE_SCHEMAS
    }


def get_max_row_no(tables: Tables) -> int:
    """Return the maximum `row_no` across the tables, or 0 if there is none."""
    numbered_dfs = (df for df in tables.values() if "row_no" in df.columns)
    row_numbers = union_all(df.select("row_no") for df in numbered_dfs)
    return row_numbers.agg(F.zeroifnull(F.max("row_no"))).first()[0]


def load_store(store: Layer, step: str | None = None) -> int:
    """Copy rows still read from the input into the store, once per `step`; return the version."""
    if not store.has_finished(step):
        tables_to_load = [
            name for name in STORE_SCHEMAS if name not in store
        ] + store.current.extended
        with store.draft(step) as draft:
            draft.replace({name: store.table(name) for name in tables_to_load})
    return store.current.steps.get(step, store.current.number)


def app_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load any missing store tables and return total and distinct row counts for all seven."""
    store = open_store(spark, data_dir, output_dir)
    load_store(store)

    def count_occurrences(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*df.drop("row_no").columns).agg(
            F.count("*").alias("row_count")
        )
        return counts.select("row_count", F.lit(1).alias("distinct_rows"))

    return sum_columns(
        {
            name: count_occurrences(df)
            for name, df in read_committed_tables(store).items()
        }
    )


def load_store_files(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    numbered: bool = True,
    line_sep: str | None = None,
) -> Tables:
    """Overwrite store tables from CSV files, given a path or glob pattern for each table.

    The tables are committed together, with their row counts in the report, and returned as written.
    If `numbered` is false, the files have no `row_no` column and it is derived from file order.
    """

    def read_csv_table(table: str) -> DataFrame:
        schema = StructType.fromDDL(STORE_SCHEMAS[table])
        file_schema = StructType(
            [field for field in schema if numbered or field.name != "row_no"]
        )
        records = read_csv_records(warehouse.spark, paths[table], file_schema, line_sep)
        if file_schema == schema:
            return records
        # Interleave row numbers to keep them unique across all tables.
        row_no = F.col("position") * len(STORE_SCHEMAS) + list(STORE_SCHEMAS).index(
            table
        )
        return with_file_order_position(records).withColumn("row_no", row_no).to(schema)

    with warehouse.layer(STORE_LAYER).draft() as draft:
        loaded = draft.replace(
            run_concurrently(warehouse.spark, read_csv_table, list(paths))
        )
        draft.report["rows"] = row_counts(loaded)
    return loaded


def import_store_files(
    spark: SparkSession,
    files_dir: str,
    output_dir: str | None = None,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Overwrite the store from a CSV export of its seven tables and return the loaded row counts.

    Each table is read from `<table>.csv` or from multiple `<table>-*.csv` files. The files contain
    `row_no` only if `numbered` is true.
    """
    paths = {table: f"{files_dir}/{table}{{,-*}}.csv" for table in STORE_SCHEMAS}
    return count_rows(
        row_count=load_store_files(Warehouse(spark, output_dir), paths, numbered)
    )


def foreign_key_violations(
    tables: Tables, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return each foreign key violation, with the value missing from the parent table."""
    return union_all(
        key.violations(tables).select(
            F.lit(key.table).alias("child_table"),
            F.lit(key.column).alias("child_column"),
            "row_no",
            F.col(key.column).alias("missing_value"),
        )
        for key in keys
    )


def app_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row that violates one of the seven foreign keys, once per violated key."""
    return foreign_key_violations(read_store_tables(spark, data_dir))
