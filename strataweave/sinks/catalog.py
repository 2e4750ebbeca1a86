"""Register databases and external tables in the Spark catalog."""

import zlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

LOAD_COLUMN = "load_id"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database if it does not exist. Raise if it exists at a different location."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :path", {"path": location}
    )
    actual_location = unquote(spark.catalog.getDatabase(name).locationUri)
    if actual_location != location:
        raise ValueError(
            f"database {name} already exists at {actual_location}, not at {location}"
        )


def _ensure_table(spark: SparkSession, table: str, layout: str, location: str) -> bool:
    """Create the table unless it exists with this layout. Return whether it was created."""
    comment = f"layout {zlib.crc32(layout.encode()):08x}"
    if spark.catalog.tableExists(table):
        existing_table = spark.catalog.getTable(table)
        # Dropping a managed table would delete its files.
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        if existing_table.description == comment:
            return False
        spark.sql(f"DROP TABLE {table}")
    create_sql = f"CREATE TABLE {table} {layout} COMMENT '{comment}' LOCATION :path"
    spark.sql(create_sql, {"path": location})
    return True


def register_table(
    spark: SparkSession,
    table: str,
    schema: str,
    file_format: str,
    folder: str,
    loads: Sequence[str],
) -> None:
    """Register an external table over exactly the given loads in `folder`.

    A table with multiple loads is partitioned by load and exposes the load ID as a column.
    """
    layout = f"({schema}) USING {file_format}"
    if len(loads) == 1:
        location = f"{folder}/{LOAD_COLUMN}={loads[0]}"
        if not _ensure_table(spark, table, layout, location):
            spark.sql(f"ALTER TABLE {table} SET LOCATION :path", {"path": location})
    else:
        _ensure_table(
            spark, table, f"{layout} PARTITIONED BY ({LOAD_COLUMN} STRING)", folder
        )
        partition_specs = " ".join(
            f"PARTITION ({LOAD_COLUMN} = '{load_id}')" for load_id in loads
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
        for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
            if (load_id := partition.removeprefix(f"{LOAD_COLUMN}=")) not in loads:
                spark.sql(
                    f"ALTER TABLE {table} DROP PARTITION ({LOAD_COLUMN} = '{load_id}')"
                )
