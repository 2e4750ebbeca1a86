"""Test that merging stored titles matches two full joins while shuffling each table only once."""

import pytest

from strataweave.operators.joins import full_join
from strataweave.operators.sizes import scanned_bytes, estimate_shuffle_partitions
from strataweave.plans.films.duckdb_sql import REFINED_TITLES
from strataweave.plans.films.refine import refine_stored
from tests.support import (
    add_rows,
    assert_matches_sql,
    physical_plan,
    settings,
    write_tables,
)
from tests.test_joins import get_largest_partition_fraction

TITLE_IDS = ["rated", "unrated", "bare", "lone", "twice", "twice", "", None, None]
RATED_IDS = [
    "rated",
    "lone",
    "twice",
    "twice",
    "stray",
    "stray",
    "lone stray",
    "",
    None,
    None,
]
ALTERNATE_IDS = [
    "rated",
    "rated",
    "unrated",
    "twice",
    "twice",
    "stray",
    "unknown",
    "",
    None,
]
PLAIN_IDS = [f"tt{number}" for number in range(300)]


def run_merge_titles(spark, base_dir, hot_ids):
    """Merge synthetic titles with null, empty, duplicate and unmatched IDs and null ratings."""
    titles = [
        {"tconst": key, "start_year": n} for n, key in enumerate(TITLE_IDS + PLAIN_IDS)
    ]
    ratings = [{"tconst": key, "num_votes": n} for n, key in enumerate(RATED_IDS)]
    input_dir = write_tables(
        base_dir,
        title_basics=[*titles, {}],
        title_ratings=[*ratings, {"tconst": "tt0"}, {"tconst": "blank stray"}, {}],
        title_akas=[
            {"title_id": key, "region_code": "FR"} for key in ALTERNATE_IDS + PLAIN_IDS
        ],
    )
    for _ in range(8):
        add_rows(
            base_dir,
            "title_akas",
            [{"title_id": key, "title": "Same"} for key in hot_ids] * 40,
        )
    return refine_stored(spark, input_dir, ["titles"])["titles"]


@pytest.mark.parametrize(
    "hot_ids", [[], ["rated"], ["twice", "stray", "unknown", None]]
)
def test_merge_shuffles_each_table_once_and_preserves_edge_case_rows(
    spark, as_if_large, tmp_path, hot_ids
):
    titles_df = run_merge_titles(spark, tmp_path, hot_ids)
    plan = physical_plan(titles_df)
    assert_matches_sql(titles_df, tmp_path, REFINED_TITLES)
    assert ("_col" in plan) == bool(hot_ids)
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 2
    assert plan.count("FileScan") == 3


def test_alternate_titles_of_hot_key_are_spread_across_partitions(
    spark, as_if_large, tmp_path
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert (
            get_largest_partition_fraction(run_merge_titles(spark, tmp_path, ["rated"]))
            < 0.3
        )


def test_full_join_rejects_details_when_left_side_may_be_skewed(spark):
    with pytest.raises(ValueError, match="hot keys"):
        full_join(spark.range(1), spark.range(2), "id", details=spark.range(3))


def test_shuffle_partitions_scale_with_input_up_to_session_limit(spark):
    df = spark.range(1_000_000)
    spark_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": scanned_bytes(df) // 1_000,
        "spark.sql.shuffle.partitions": 5_000,
    }
    with settings(spark, spark_conf):
        assert [
            estimate_shuffle_partitions(*[df] * copies) for copies in (1, 2, 3)
        ] == [2_000, 4_000, 5_000]
