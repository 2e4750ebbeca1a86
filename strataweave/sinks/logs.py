"""Text logs of a run's output rows, for manual inspection or command-line tools."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from strataweave.operators.sizes import scanned_bytes
from strataweave.session import run_concurrently
from strataweave.sinks.layers import Layer

RUN_TIME_FORMAT = "%Y_%m_%d_%H_%M_%S"
# As plain text, a table takes 10 to 40 times its stored size.
MAX_UNCOMPRESSED_LOG_BYTES = 64 << 10


def log_tables(layer: Layer, tables: Mapping[str, DataFrame]) -> str:
    """Write each table as JSON Lines and return this run's log directory.

    Large tables are gzip-compressed and remain readable with `zcat` or Spark.
    """
    run_time = datetime.now(timezone.utc).strftime(RUN_TIME_FORMAT)
    log_dir = layer.files.new_folder(f"{layer.location}/run-logs/{run_time}-")

    def log_table(name: str) -> None:
        codec = (
            "gzip" if scanned_bytes(tables[name]) > MAX_UNCOMPRESSED_LOG_BYTES else None
        )
        tables[name].write.json(
            f"{log_dir}/{name}", compression=codec, ignoreNullFields=False
        )

    run_concurrently(layer.spark, log_table, list(tables))
    return log_dir
