"""Export warehouse tables to a directory of stored tables that any job can use as input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strataweave.functions.matching import has_field
from strataweave.operators.census import Tables, count_rows, union_with_label, union_all
from strataweave.operators.ranking import latest_per_key
from strataweave.plans.appstore.store import STORE_LAYER, read_committed_tables
from strataweave.plans.films.feeds import ROW_KEYS
from strataweave.session import run_concurrently
from strataweave.sinks.layers import Layer, Warehouse
from strataweave.sinks.scratch import materialize_to_parquet
from strataweave.sources.tables import SCHEMAS, SHEETS, table_path

# Later layers take precedence when table names collide.
LAYERS = ("staging", "ratings", "products")

STORED_TABLE_NAMES = {"reviews": "app_reviews", "products": "food_products"}


def _read_with_arrival_order(layer: Layer, name: str) -> DataFrame:
    """Read a table, adding `arrival` to ingested rows since `line_id` can repeat across loads."""
    if "line_id" not in (df := layer.table(name)).columns:
        return df
    return union_all(
        batch_df.withColumn("arrival", F.struct(F.lit(batch_index), "line_id"))
        for batch_index, batch_df in enumerate(layer.loads(name))
    )


def to_stored_tables(warehouse_tables: Tables) -> dict[str, DataFrame]:
    """Conform the available tables to the stored schemas, keeping the latest feed row per key."""
    tables = {
        STORED_TABLE_NAMES.get(name, name): df for name, df in warehouse_tables.items()
    }
    for name, keys in ROW_KEYS.items():
        if name in tables and "arrival" in tables[name].columns:
            tables[name] = latest_per_key(
                tables[name].filter(has_field(*keys)), keys, "arrival"
            )
    if "title_basics" in tables and "title_crew" in tables:
        crew_df = tables["title_crew"].select("tconst", "directors", "writers")
        tables["title_basics"] = tables["title_basics"].join(crew_df, "tconst", "left")
    for name, sheets in SHEETS.items():
        if all(sheet in tables for sheet in sheets):
            tables[name] = union_with_label(
                {sheet: tables[sheet] for sheet in sheets}, "sheet"
            )
    return {
        name: tables[name].to(StructType.fromDDL(schema))
        for name, schema in SCHEMAS.items()
        if name in tables
    }


def export_stored_tables(
    spark: SparkSession, warehouse_dir: str, data_dir: str
) -> DataFrame:
    """Export a warehouse's staged and modified tables as job inputs and return their row counts.

    The tables must not already exist in `data_dir`. The app store is exported in full, including
    unmodified tables. Regional cinema is exported only if all of its sheets were staged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse_tables = {}
    for layer in map(warehouse.layer, filter(warehouse.has_layer, LAYERS)):
        warehouse_tables |= {
            name: _read_with_arrival_order(layer, name) for name in layer.current.tables
        }
    if warehouse.has_layer(STORE_LAYER):
        warehouse_tables |= read_committed_tables(warehouse.layer(STORE_LAYER))
    tables = to_stored_tables(warehouse_tables)
    if not tables:
        raise ValueError(f"{warehouse_dir} holds no staged or changed tables")

    def export_table(name: str) -> DataFrame:
        return materialize_to_parquet(tables[name], table_path(data_dir, name))

    return count_rows(row_count=run_concurrently(spark, export_table, list(tables)))
