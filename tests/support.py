"""Helpers for building test data, comparing results and injecting failures."""

import math
import re
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from strataweave.sinks.files import FileSystem
from strataweave.sources.tables import SCHEMAS

RELATIONAL_SCHEMAS = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": """c_custkey bigint, c_name string, c_nationkey int, c_acctbal double,
        c_mktsegment string""",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def comparable(value: Any) -> Any:
    """Return a hashable form of a value, rounding floats to ten digits and making NaNs equal."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{round(value, 10):.10g}")
    if isinstance(value, Mapping):
        return tuple(map(comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return value


def to_multiset(rows: DataFrame | Iterable[Any]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Any], expected: DataFrame | Iterable[Any]
):
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert not extra and not missing, f"surplus: {extra}\nmissing: {missing}"


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB, registering each table in `data_dir` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, query)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == schema.simpleString()
    assert_same_rows(actual_df.toArrow().to_pylist(), expected.to_pylist())


def add_rows(data_dir: Path, table: str, records: Sequence[Mapping[str, Any]]) -> None:
    """Append records to a source table as a new Parquet file. Omitted columns are null."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL((SCHEMAS | RELATIONAL_SCHEMAS)[table]))
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / file_name)


def write_tables(data_dir: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write every source table, leaving it empty unless its records are provided."""
    for table in SCHEMAS | RELATIONAL_SCHEMAS:
        add_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def build_line_records(
    files: Mapping[str, Sequence[str]], first_id: int = 1
) -> list[dict[str, Any]]:
    """Build one record per file line. File names must start with the feed name and a hyphen."""
    lines = [
        {
            "feed": file_name.split("-")[0],
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for file_name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    return [
        line | {"line_id": line_id}
        for line_id, line in enumerate(lines, start=first_id)
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Repeatedly notify the scheduler that the worker holding all shuffle files was lost.

    Tasks that have not fetched them yet fail, and upstream stages are recomputed. The interval
    backs off exponentially so that every job eventually has time to finish.
    """
    sc = spark._jsc.sc()
    stop_event = threading.Event()
    host = sc.env().blockManager().blockManagerId().host()

    def simulate_worker_loss() -> None:
        interval = 0.5
        while not stop_event.wait(interval):
            sc.dagScheduler().workerRemoved("worker", host, "lost for a test")
            interval *= 1.3

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing any cleanup in `except Exception` handlers."""


@contextmanager
def stopped_before_publishing(layer: str, survivals: int = 0) -> Iterator[None]:
    """Allow `survivals` commits to a layer, then crash between the next write and its commit.

    Pass `_releases` as the layer to target commits that publish several layers together.
    """
    create_text = FileSystem.create_text
    call_counter = count()

    def create_text_or_crash(fs: FileSystem, path: str, text: str) -> None:
        if (
            re.search(rf"/{layer}(/_versions)?/\d+\.json", path)
            and next(call_counter) == survivals
        ):
            raise SimulatedCrash
        create_text(fs, path, text)

    with patch.object(FileSystem, "create_text", create_text_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


def snapshot_files(directory: str | Path) -> dict[Path, bytes]:
    """Return the contents of every file under a directory, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }
