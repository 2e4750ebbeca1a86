"""Low-cost key column profiling, to decide where an exact audit or skew mitigation is needed."""

from pyspark.sql import DataFrame, SparkSession

from strataweave.operators.census import union_with_label
from strataweave.operators.sketches import estimate_cardinalities, find_frequent_values
from strataweave.sources.tables import read_table

CANDIDATE_KEYS = {
    "title_principals": ["tconst", "nconst"],
    "title_akas": ["title_id", "title"],
    "name_basics": ["nconst", "primary_name"],
    "app_reviews": ["app_id", "author"],
}
JOIN_KEYS = {
    "title_principals": "nconst",
    "title_akas": "region_code",
    "app_reviews": "app_id",
    "listings": "host_id",
}


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate key column and report its row and null counts."""
    return union_with_label(
        {
            table: estimate_cardinalities(read_table(spark, data_dir, table), columns)
            for table, columns in CANDIDATE_KEYS.items()
        }
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find hot keys in join or grouping columns that account for at least `share` of the rows."""
    return union_with_label(
        {
            table: find_frequent_values(
                read_table(spark, data_dir, table), column, share
            )
            for table, column in JOIN_KEYS.items()
        }
    )
