"""Compute order-dependent values over an entire table or a very large group.

A plain window would sort the table or group in a single task. These operators split the sort order
into ranges, process each independently, and pass only one aggregate per range between them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataweave.operators.ranking import Order
from strataweave.session import create_local_df, get_shuffle_partitions
from strataweave.sinks.scratch import freeze

# Sequence numbers per range. They are unique, so this also caps the row count of a range.
RANGE_WIDTH = 1 << 18
# Spark pads partition numbers in file names to five digits, so only this many sort correctly.
NAMEABLE_RANGES = 100_000


def number_in_order(rows: DataFrame, order: Order) -> DataFrame:
    """Sort the rows and prepend a consecutive, 1-based `position` column.

    The result's partitions, the rows within them and the names of any output files all follow the
    sort order, regardless of the session's shuffle partition count.
    """
    if get_shuffle_partitions(rows.sparkSession) <= NAMEABLE_RANGES:
        sorted_df = rows.orderBy(*order)
    else:
        sorted_df = rows.repartitionByRange(
            NAMEABLE_RANGES, *order
        ).sortWithinPartitions(*order)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = freeze(sorted_df.withColumns(id_cols))
    partition_stats = (
        indexed_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_position = [], 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_position - first_row_id))
        next_position += row_count
    offsets_df = create_local_df(
        rows.sparkSession, offsets, "_range int, _shift bigint"
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return indexed_df.join(F.broadcast(offsets_df), "_range").select(
        position, *rows.columns
    )


def _aggregate_preceding(
    rows: DataFrame,
    key: str,
    sequence_col: str,
    value: Column,
    agg_func: Callable[[Column | str], Column],
    range_width: int,
) -> DataFrame:
    """Aggregate preceding rows per key: `_near` in the current range, `_far` in earlier ranges."""
    frame = (Window.unboundedPreceding, -1)
    within_range = (
        Window.partitionBy(key, "_range").orderBy(sequence_col).rowsBetween(*frame)
    )
    across_ranges = Window.partitionBy(key).orderBy("_range").rowsBetween(*frame)
    ranged_df = rows.withColumn("_range", F.floor(F.col(sequence_col) / range_width))
    prior_ranges_df = (
        ranged_df.groupBy(key, "_range")
        .agg(agg_func(value).alias("_total"))
        .select(key, "_range", agg_func("_total").over(across_ranges).alias("_far"))
        .filter(F.isnotnull("_far"))
    )
    within_range_df = ranged_df.withColumn("_near", agg_func(value).over(within_range))
    return within_range_df.join(prior_ranges_df, [key, "_range"], "left")


def number_within_key(
    rows: DataFrame, key: str, sequence_col: str, range_width: int = RANGE_WIDTH
) -> DataFrame:
    """Add each row's 1-based `position` within its non-null key, by ascending `sequence_col`."""
    counts_df = _aggregate_preceding(
        rows, key, sequence_col, F.lit(1), F.sum, range_width
    )
    position = F.zeroifnull("_near") + F.zeroifnull("_far") + 1
    return counts_df.select(*rows.columns, position.alias("position"))


def with_previous_value(
    rows: DataFrame,
    key: str,
    sequence_col: str,
    name: str,
    value: Column,
    range_width: int = RANGE_WIDTH,
) -> DataFrame:
    """Add column `name` with the last non-null `value` in earlier rows of the same non-null key."""
    sequenced_value = F.when(
        value.isNotNull(), F.struct(sequence_col, value.alias("_value"))
    )
    preceding_df = _aggregate_preceding(
        rows, key, sequence_col, sequenced_value, F.max, range_width
    )
    return preceding_df.select(
        *rows.columns, F.coalesce("_near._value", "_far._value").alias(name)
    )
