"""Bucket and sort tables to reduce I/O for lookups and joins, since Spark has no indexes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataweave.operators.sizes import scanned_bytes
from strataweave.operators.skew import HotKeys
from strataweave.sinks.layers import Layer

BUCKET_BYTES = 256 << 20
MIN_BUCKETS = 8
MAX_BUCKETS = 65_536


def estimate_bucket_count(*tables: DataFrame) -> int:
    """Estimate a bucket count from the largest table. Joined tables must use the same count."""
    num_buckets = math.ceil(max(scanned_bytes(df) for df in tables) / BUCKET_BYTES)
    return min(max(num_buckets, MIN_BUCKETS), MAX_BUCKETS)


def write_bucketed(
    layer: Layer,
    name: str,
    df: DataFrame,
    bucket_by: str,
    sort_by: str,
    num_buckets: int,
) -> DataFrame:
    """Write a full bucketed copy of `df`, then point the layer's view `name` at it.

    A lookup on `bucket_by` reads one bucket, and a join on it avoids a shuffle. Files are sorted by
    `sort_by`, so Parquet statistics let a lookup on that column skip most pages. Hot keys are
    salted so that their buckets are written by multiple tasks.
    """
    table_dir = layer.files.new_folder(f"{layer.location}/{name}_")
    table_name = f"{layer.database}.{table_dir.rsplit('/', 1)[-1]}"
    # Match Spark's bucket assignment so that each task writes few files.
    bucket_id = F.pmod(F.hash(bucket_by), F.lit(num_buckets))
    salted_df = HotKeys.of(df, [bucket_by]).deal(df, "_slot")
    repartitioned_df = salted_df.repartition(num_buckets, bucket_id, "_slot").drop(
        "_slot"
    )
    writer = repartitioned_df.write.format("parquet").option("path", table_dir)
    writer.bucketBy(num_buckets, bucket_by).sortBy(sort_by).saveAsTable(table_name)
    return layer.create_view(name, f"SELECT * FROM {table_name}")
