"""Lookups that traverse the stored graph from a single start node."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.census import union_with_label
from strataweave.plans.listings.graph import (
    GRAPH_LAYER,
    LISTING_COLUMNS,
    open_graph,
    read_graph,
    write_graph,
)
from strataweave.plans.listings.patterns import order_by_user_name, order_by_price
from strataweave.sinks.layers import Warehouse


def stored_graph_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    host_id: str = "1000000000",
    neighborhood_id: str = "Z00000",
    bedrooms: int = 3,
    listing_id: str = "1000000333",
) -> DataFrame:
    """Look up a host's and a neighborhood's cheapest listings, and a listing's first reviewers.

    Reviewers are sorted by name. Neighborhoods with the same name are treated as one. If `data_dir`
    has no graph layer, the graph is first built from its listings and written to the warehouse.
    """
    if (warehouse := Warehouse(spark, data_dir)).has_layer(GRAPH_LAYER):
        graph = open_graph(warehouse)
    else:
        graph = write_graph(Warehouse(spark, output_dir), read_graph(spark, data_dir))

    neighborhood_df = graph.nodes["Neighborhood"].filter(
        F.col("neighborhood_id") == neighborhood_id
    )
    (neighborhood_name,) = neighborhood_df.agg(F.min("neighborhood_name")).first()
    neighborhood_filters = {
        "Neighborhood": F.col("neighborhood_name") == neighborhood_name,
        "Listing": F.col("bedrooms") == bedrooms,
    }
    host_filters = {"Host": F.col("host_id") == host_id}
    listing_filters = {"Listing": F.col("listing_id") == listing_id}
    host_listings_df = graph.first_ends(
        "Host", ["HOSTS"], host_filters, order_by_price(), 10
    )
    neighborhood_listings_df = graph.first_ends(
        "Neighborhood", ["IN_NEIGHBORHOOD"], neighborhood_filters, order_by_price(), 5
    )
    reviewers_df = graph.first_ends(
        "Listing", ["REVIEWS", "WROTE"], listing_filters, order_by_user_name(), 10
    )

    def select_node_columns(df: DataFrame, *columns: str) -> DataFrame:
        output_cols = ("position", "node_id", "node_name", *columns[2:])
        return df.select("position", *columns).toDF(*output_cols)

    lookups = {
        "host": select_node_columns(host_listings_df, *LISTING_COLUMNS),
        "neighborhood": select_node_columns(neighborhood_listings_df, *LISTING_COLUMNS),
        "listing": select_node_columns(reviewers_df, "user_id", "user_name"),
    }
    return union_with_label(lookups, "lookup_name")
