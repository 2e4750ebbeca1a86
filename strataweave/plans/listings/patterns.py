"""Pattern queries on the listing graph. Ids match exactly, and strings sort by code point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.census import union_with_label
from strataweave.operators.integrity import find_conflicting_values
from strataweave.operators.joins import lookup_join
from strataweave.operators.ranking import Order, top_k, top_k_per_group
from strataweave.plans.listings.graph import LISTING_COLUMNS, listing_graph, read_graph
from strataweave.sources.tables import read_table


def order_by_price() -> Order:
    return [F.asc_nulls_last("price"), "listing_id"]


def order_by_user_name() -> Order:
    return [F.asc_nulls_last("user_name"), "user_id"]


def graph_unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host, neighborhood and user ids with conflicting property values."""
    listings_df = read_table(spark, data_dir, "listings")
    candidates = {
        "Host": listings_df.select("host_id", "host_location"),
        "Neighborhood": listings_df.select("neighborhood_id", "neighborhood_name"),
        "User": listings_df.select(F.inline("reviews")).select("user_id", "user_name"),
    }
    conflicts = {
        label: find_conflicting_values(df.toDF("node_id", "value"), "node_id", "value")
        for label, df in candidates.items()
    }
    return union_with_label(conflicts, "label")


def hosts_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts in each location."""
    hosts_df = read_graph(spark, data_dir).nodes["Host"]
    return hosts_df.groupBy("host_location").agg(F.count("*").alias("hosts"))


def host_cheapest_listings(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the cheapest listings for each host."""
    # Each listing has a single host and already contains its id, so no join is needed.
    listings_df = read_table(spark, data_dir, "listings").filter(F.isnotnull("host_id"))
    projected_df = listings_df.select("host_id", *LISTING_COLUMNS)
    return top_k_per_group(projected_df, "host_id", order_by_price(), limit)


def neighborhood_cheapest_listings(
    spark: SparkSession, data_dir: str, *, bedrooms: int = 3, limit: int = 5
) -> DataFrame:
    """Return the cheapest listings with the given bedroom count for each neighborhood name."""
    listings_df = read_table(spark, data_dir, "listings")
    neighborhoods_df = (
        listing_graph(listings_df)
        .nodes["Neighborhood"]
        .filter(F.isnotnull("neighborhood_name"))
    )
    filtered_df = listings_df.filter(F.col("bedrooms") == bedrooms).drop(
        "neighborhood_name"
    )
    joined_df = lookup_join(filtered_df, neighborhoods_df, "neighborhood_id")
    projected_df = joined_df.select("neighborhood_name", *LISTING_COLUMNS)
    return top_k_per_group(projected_df, "neighborhood_name", order_by_price(), limit)


def listing_reviewers(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return each listing's first reviewers in name order, one row per review."""
    graph = read_graph(spark, data_dir)
    return graph.first_paths(
        "Listing", ["REVIEWS", "WROTE"], order_by_user_name(), limit
    )


def amenity_reviewers(
    spark: SparkSession,
    data_dir: str,
    *,
    amenity: str = "Washer / Dryer",
    limit: int = 10
) -> DataFrame:
    """Return the first reviewers of listings with an amenity in name order, one row per path."""
    graph = read_graph(spark, data_dir)
    filters = {"Amenity": F.col("amenity") == amenity}
    return graph.first_ends(
        "Amenity", ["HAS", "REVIEWS", "WROTE"], filters, order_by_user_name(), limit
    )


def neighborhood_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per neighborhood and amenity."""
    paths_df = read_graph(spark, data_dir).paths(
        "Neighborhood", ["IN_NEIGHBORHOOD", "HAS"]
    )
    return paths_df.groupBy("neighborhood_id", "amenity").agg(
        F.count("*").alias("listing_count")
    )


def top_amenities(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return the top amenities by listing count."""
    degrees_df = read_graph(spark, data_dir).count_paths("Listing", ["HAS"])
    counts_df = degrees_df.withColumnRenamed("paths", "listing_count")
    return top_k(counts_df, [F.desc("listing_count"), "amenity"], limit)


def top_neighborhoods(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the top neighborhoods by listing count."""
    graph = read_graph(spark, data_dir)
    degrees_df = graph.count_paths("Listing", ["IN_NEIGHBORHOOD"])
    neighborhoods_df = graph.nodes["Neighborhood"].join(degrees_df, "neighborhood_id")
    counts_df = neighborhoods_df.withColumnRenamed("paths", "listing_count")
    return top_k(counts_df, [F.desc("listing_count"), "neighborhood_id"], limit)
