"""Estimate the size of a DataFrame from query plan statistics, without executing it."""

import math

from pyspark.sql import DataFrame, SparkSession

from strataweave.session import get_shuffle_partitions

# Rows take more space in a shuffle than in an encoded columnar file.
SHUFFLE_EXPANSION_FACTOR = 2


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's inputs, which is very large if any size is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def estimate_shuffle_partitions(*dfs: DataFrame) -> int:
    """Estimate how many partitions adaptive query execution would use to shuffle the inputs."""
    spark = dfs[0].sparkSession
    conf_entry = (
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    advisory_bytes = spark._jsparkSession.sessionState().conf().getConf(conf_entry)
    num_partitions = math.ceil(
        SHUFFLE_EXPANSION_FACTOR * sum(map(scanned_bytes, dfs)) / advisory_bytes
    )
    return min(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's inputs are small enough to process in a single task."""
    return scanned_bytes(rows) <= max(get_broadcast_threshold(rows.sparkSession), 0)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast join threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= get_broadcast_threshold(rows.sparkSession)
