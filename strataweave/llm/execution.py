"""Partitioning and intermediate table helpers for corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.sizes import fits_broadcast, scanned_bytes
from strataweave.session import get_shuffle_partitions
from strataweave.sinks.scratch import Scratch

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 1 << 19
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition documents if the input files are too small to give each core a split."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    input_bytes = scanned_bytes(docs)
    if not 2 * MIN_TASK_BYTES <= input_bytes <= cores * MIN_SPLIT_BYTES:
        return docs
    return docs.repartition(min(cores, input_bytes // MIN_TASK_BYTES), "doc_id")


@contextmanager
def staged_work(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch tables in the shared directory for a job that runs as a series of writes.

    Losing an executor only affects the current write. Shuffle files are cleaned up after each
    write, so local disks only need room for the largest step rather than all steps combined.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def text_variant(docs: DataFrame) -> Column:
    """Return a hash column that distinguishes different texts with the same `doc_id`.

    If all ids are unique, return a constant instead, which costs nothing in a compressed shuffle.
    """
    duplicate_ids = docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    return F.lit(0).cast("long") if duplicate_ids.count() == 0 else F.xxhash64("text")


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key to mitigate skew.

    Each lookup row is replicated only for the salt values that occur with its key, so a rare key
    needs just one copy. `salt_by` should vary across rows with the same key.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, key, "left")
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_slot", salt)
    replicated_lookup = salted.select(key, "_slot").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_slot"], "left").drop("_slot")
