"""Single-pass estimates for key columns. Only fixed-size sketches are shuffled, never the keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Sketches are merged in this many groups first, so no task has to merge one from every partition.
MERGE_GROUPS = 256
# A frequent-items sketch has an error below 3.5 * rows / counters: here, 1/20 of the minimum share.
COUNTERS_PER_REPORTED_VALUE = 70


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact `row_count` and `null_count` and a `distinct_estimate` per `column_name`."""
    partial_aggs = [F.count("*").alias("rows")]
    column_stats = []
    for index, name in enumerate(columns):
        # Hash first to support any type and to count empty strings, which the sketch would skip.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        partial_aggs.append(
            F.hll_sketch_agg(hashed, REGISTER_BITS).alias(f"sketch_{index}")
        )
        partial_aggs.append(F.count_if(F.isnull(name)).alias(f"nulls_{index}"))
        estimate = F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{index}"))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.zeroifnull(F.sum("rows")).alias("row_count"),
                F.zeroifnull(F.sum(f"nulls_{index}")).alias("null_count"),
                estimate.alias("distinct_estimate"),
            )
        )
    partials_df = _group_for_merge(df.select(*columns)).agg(*partial_aggs)
    return partials_df.agg(F.array(*column_stats).alias("reports")).select(
        F.inline("reports")
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return every `key_value` that makes up at least `min_share` of the column's `non_null_rows`.

    `count_estimate` never underestimates, and overestimates by at most 1/20 of that share, so
    values just below the threshold may also be returned.
    """
    max_values = math.ceil(2 / min_share)
    num_counters = F.lit(math.ceil(COUNTERS_PER_REPORTED_VALUE / min_share))
    partials_df = _group_for_merge(df.select(column).filter(F.isnotnull(column))).agg(
        F.call_function("approx_top_k_accumulate", F.col(column), num_counters).alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that an empty column yields no rows; a global merge would fail.
    merged_df = partials_df.groupBy(F.lit(column).alias("column_name")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("rows").alias("non_null_rows"),
    )
    top_values = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_values)
    )
    return merged_df.select(
        "column_name",
        F.inline(top_values).alias("key_value", "count_estimate"),
        "non_null_rows",
    ).filter(F.col("count_estimate") / F.col("non_null_rows") >= min_share)
