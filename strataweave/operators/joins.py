"""Skew-resistant equi-joins that salt hot keys.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle,
which an aggregated lookup does not, and it never splits a full outer join. These joins detect hot
keys by sampling and salt only those keys: their rows are distributed across salt buckets, and the
matching rows on the other side are replicated to each bucket. Sampling affects only partitioning,
never the result.

As in SQL, null keys never match.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataweave.operators.census import union_all
from strataweave.operators.sizes import (
    fits_broadcast,
    is_small,
    estimate_shuffle_partitions,
)
from strataweave.operators.skew import HotKeys


def _join_keys(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> list[str]:
    keys = [on] if isinstance(on, str) else list(on)
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    return keys


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per key.

    `how` is 'inner', 'left', 'semi' or 'anti'. The column order of `df` is preserved. A lookup
    within the session's broadcast threshold is left for Spark to broadcast.

    Sampling recomputes the join keys of `df`. If that would rerun an upstream join, pass a cheaper
    DataFrame with the same key distribution as `keys_like`.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    keys = _join_keys(df, lookup_df, on)
    lookup_cols = [
        name
        for name in lookup_df.columns
        if name not in keys and how in ("inner", "left")
    ]
    output_cols = [*df.columns, *lookup_cols]
    needs_shuffle = not is_small(df) and not fits_broadcast(lookup_df)
    if needs_shuffle and (
        hot_keys := HotKeys.of(df if keys_like is None else keys_like, keys)
    ):
        df, lookup_df = hot_keys.deal(df, "_slot"), hot_keys.copy(
            lookup_df, "_slot", "_copied"
        )
        keys = [*keys, "_slot"]
    return df.join(lookup_df, keys, how).select(*output_cols)


def semi_join(df: DataFrame, other_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df`. Either side may have duplicate keys."""
    return lookup_join(
        df, other_df.select(_join_keys(df, other_df, on)).distinct(), on, "semi"
    )


def anti_join(df: DataFrame, other_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not exist in `other_df`."""
    return lookup_join(
        df, other_df.select(_join_keys(df, other_df, on)).distinct(), on, "anti"
    )


def split_by_match(
    df: DataFrame, other_df: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `semi_join` and `anti_join`, sampling for hot keys only once."""
    keys_df = (
        other_df.select(_join_keys(df, other_df, on))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    flagged_df = lookup_join(df, keys_df, on, "left")
    return flagged_df.filter("_found").drop("_found"), flagged_df.filter(
        F.isnull("_found")
    ).drop("_found")


def not_in(df: DataFrame, other_df: DataFrame, column: str) -> DataFrame:
    """Apply SQL `NOT IN` without the full broadcast of `other_df` that Spark would otherwise use.

    Returns all rows if `other_df` is empty, and no rows if it contains a null. Otherwise returns
    the rows whose value is non-null and has no match.
    """
    has_null = other_df.agg(F.max(F.isnull(column))).first()[0]
    if has_null is None:
        return df
    if has_null:
        return df.filter(F.lit(False))
    return anti_join(df.filter(F.isnotnull(column)), other_df, column)


def _attach_details(
    df: DataFrame,
    details: DataFrame,
    keys: list[str],
    salt_cols: list[str],
    num_partitions: int,
) -> DataFrame:
    """Add an array of matching `_details` to each row, plus one `_stray` row per unmatched detail.

    Uses a window because Spark tracks its output partitioning. The partitioning of a full outer
    join is unknown to Spark, so its result would be shuffled again for the next join.
    """
    on = [*keys, *salt_cols]
    detail_structs = details.select(
        *on, F.struct(*details.drop(*on).columns).alias("_detail")
    )
    combined_df = union_all([df, detail_structs]).repartition(num_partitions, *on)
    is_main_row = F.isnull("_detail")
    has_key = reduce(operator.and_, map(F.isnotnull, keys))
    # Details sort first and only main rows collect them, so same-key details skip each other.
    key_window = Window.partitionBy(*on).orderBy(is_main_row.cast("int"))
    preceding_window = key_window.rangeBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matched_details = F.collect_list(F.when(has_key, F.col("_detail"))).over(
        preceding_window
    )
    is_orphan = ~is_main_row & ~F.bool_or(has_key & is_main_row).over(full_window)
    # Details with a hot key were replicated to every salt bucket, so keep only one unmatched copy.
    for salt_col in salt_cols:
        is_orphan &= F.col(salt_col) == 0
    new_cols = {
        "_details": F.when(is_main_row, matched_details).otherwise(F.array("_detail")),
        "_stray": is_orphan,
    }
    return (
        combined_df.withColumns(new_cols)
        .filter(is_main_row | F.col("_stray"))
        .drop("_detail")
    )


def _full_join_with_details(
    left: DataFrame,
    details: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_cols: list[str],
) -> DataFrame:
    """Run two full outer joins in one stage with twice the partitions, shuffling each table once."""
    on = [*keys, *salt_cols]
    enriched_df = _attach_details(
        left,
        details,
        keys,
        salt_cols,
        2 * estimate_shuffle_partitions(left, details, right),
    )
    renamed_right = right.withColumnsRenamed({key: f"_right_{key}" for key in on})
    join_conditions = (F.col(key) == F.col(f"_right_{key}") for key in on)
    return enriched_df.join(
        renamed_right, [*join_conditions, ~F.col("_stray")], "full"
    ).select(
        *(F.coalesce(key, f"_right_{key}").alias(key) for key in on),
        *left.drop(*on).columns,
        F.inline_outer("_details"),
        *right.drop(*on).columns,
    )


def _salted_grid_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    sample_sources: tuple[DataFrame | None, DataFrame],
    details: DataFrame | None = None,
) -> DataFrame:
    """Join by salting each side's hot keys and replicating matches to the other side's buckets.

    `sample_sources` holds the DataFrame to sample for each side's hot keys, or None if it has none.
    """
    keys = _join_keys(left, right, on)
    left_hot_keys, right_hot_keys = (
        df and HotKeys.of(df, keys) for df in sample_sources
    )
    salt_cols = []

    def join(left: DataFrame, details: DataFrame | None, right: DataFrame) -> DataFrame:
        if details is None:
            return left.join(right, [*keys, *salt_cols], how)
        return _full_join_with_details(left, details, right, keys, salt_cols)

    if not left_hot_keys and not right_hot_keys:
        return join(left, details, right)

    left = left.withColumn("_left_copy", F.lit(False))
    right = right.withColumn("_right_copy", F.lit(False))
    if left_hot_keys:
        left, right = left_hot_keys.deal(left, "_row"), left_hot_keys.copy(
            right, "_row", "_right_copy"
        )
        salt_cols.append("_row")
    if right_hot_keys:
        right, left = right_hot_keys.deal(right, "_col"), right_hot_keys.copy(
            left, "_col", "_left_copy"
        )
        details = details and right_hot_keys.copy(details, "_col", "_copied").drop(
            "_copied"
        )
        salt_cols.append("_col")
    # A row is replicated only if its key was seen on the other side. A replica without a match
    # just landed in an empty salt bucket, so it must not be returned as an unmatched row.
    is_match = F.isnotnull("_left_copy") & F.isnotnull("_right_copy")
    joined_df = join(left, details, right)
    filtered_df = joined_df.filter(
        is_match | ~F.coalesce("_left_copy", "_right_copy", F.lit(False))
    )
    return filtered_df.drop(*salt_cols, "_left_copy", "_right_copy")


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    left_like: DataFrame | None = None,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner join in which either side may have hot keys.

    `left_like` and `right_like` are sampled instead of the inputs; see `keys_like` in `lookup_join`.
    """
    return _salted_grid_join(
        left, right, on, "inner", (left_like or left, right_like or right)
    )


def full_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    unique_left: bool = False,
    left_like: DataFrame | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Perform a full outer join in which either side may have hot keys, including null.

    Set `unique_left` to skip sampling a left side known to have no hot keys. This also allows
    `details`, a third table with few rows per key that is full-joined to the left side in the same
    shuffle. A detail row with no matching left row does not match any right row either.
    """
    if details and not unique_left:
        raise ValueError("details need a left side without hot keys")
    sample_sources = (None if unique_left else left_like or left, right)
    return _salted_grid_join(left, right, on, "full", sample_sources, details)
