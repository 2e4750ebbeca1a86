"""Analysis of the collaboration graph, which links people credited on the same title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.connectivity import (
    connected_components,
    compute_shortest_distances,
)
from strataweave.sources.tables import read_table


def _read_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    credits = read_table(spark, data_dir, "title_principals").filter(
        F.isnotnull("nconst")
    )
    return credits.select(
        F.col("nconst").alias("member"), F.col("tconst").alias("group")
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group credited people into connected components based on shared titles."""
    components = connected_components(_read_memberships(spark, data_dir))
    return components.toDF("nconst", "circle_id", "circle_size")


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's shortest-path distance from the person with the most titles."""
    memberships = _read_memberships(spark, data_dir)
    title_counts = memberships.groupBy("member").agg(
        F.count_distinct("group").alias("titles")
    )
    source_vertex = title_counts.orderBy(F.desc("titles"), "member").limit(1)
    return compute_shortest_distances(memberships, source_vertex).toDF(
        "nconst", "distance"
    )
