import pytest
from pyspark.sql import functions as F

from strataweave.operators.joins import full_join, inner_join, lookup_join, not_in
from strataweave.operators.skew import HotKeys
from strataweave.session import create_local_df
from tests.support import assert_same_rows, physical_plan

ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return skewed rows: 1/3 duplicates with key 7, 1/6 null keys and 1/6 one unmatched key."""
    key_expr = "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN 7 WHEN 2 THEN NULL WHEN 3 THEN -1 ELSE id END"
    return spark.range(ROWS, numPartitions=16).selectExpr(
        f"{key_expr} AS key", "'same' AS fact"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 2 * ROWS, 7).selectExpr(
        "nullif(id, 0) AS key", "id AS detail"
    )


def get_largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_only_frequent_keys_are_detected_as_hot(as_if_large, skewed, lookup):
    assert HotKeys.of(skewed, ["key"]).slots == {(7,): 6, (None,): 3, (-1,): 3}
    assert not HotKeys.of(lookup, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(as_if_large, skewed, lookup, how):
    joined_df = lookup_join(skewed, lookup, "key", how)
    assert "_slot" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_lookup_join_reduces_partition_skew(as_if_large, skewed, lookup):
    def filter_on_detail(df):
        return df.filter("detail IS NULL OR detail >= 0")

    assert (
        get_largest_partition_fraction(
            filter_on_detail(skewed.join(lookup, "key", "left"))
        )
        > 0.35
    )
    assert (
        get_largest_partition_fraction(
            filter_on_detail(lookup_join(skewed, lookup, "key", "left"))
        )
        < 0.25
    )


def test_small_lookup_is_broadcast_without_salting(skewed, lookup):
    plan = physical_plan(lookup_join(skewed, lookup, "key", "left"))
    assert "BroadcastHashJoin" in plan and "_slot" not in plan


@pytest.mark.parametrize(("join", "how"), [(inner_join, "inner"), (full_join, "full")])
@pytest.mark.parametrize(
    "partitions", [1, 6], ids=["some slots empty", "all slots filled"]
)
def test_joins_with_hot_keys_on_both_sides(spark, as_if_large, join, how, partitions):
    def make_skewed_df(value_col, hot_key, offset):
        key_expr = f"CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN {hot_key} ELSE id END"
        df = spark.range(offset, offset + 300, numPartitions=partitions)
        return df.selectExpr(f"{key_expr} AS key", f"id AS {value_col}")

    left = make_skewed_df("a", 203, 0)
    right = make_skewed_df("b", -5, 100)
    assert_same_rows(join(left, right, "key"), left.join(right, "key", how))


def test_lookup_join_rejects_mismatched_key_types(as_if_large, skewed, lookup):
    with pytest.raises(TypeError):
        lookup_join(skewed, lookup.withColumn("key", F.col("key").cast("int")), "key")


@pytest.mark.parametrize(
    ("others", "kept"),
    [([], [1, 2, 2, None]), ([1, 1], [2, 2]), ([1, None], []), ([None], [])],
)
def test_not_in_follows_sql_null_semantics(spark, others, kept):
    def make_df(values):
        return create_local_df(spark, [(value,) for value in values], "x int")

    assert_same_rows(
        not_in(make_df([1, 2, 2, None]), make_df(others), "x"), make_df(kept)
    )
