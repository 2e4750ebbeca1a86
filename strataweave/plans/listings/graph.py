"""Build, store and prune the rental listing graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.functions.matching import has_field
from strataweave.operators.census import count_rows, union_with_label
from strataweave.operators.graph import PropertyGraph
from strataweave.operators.integrity import IntegrityError
from strataweave.sinks.layers import Warehouse
from strataweave.sources.tables import read_table

LISTING_COLUMNS = (
    "listing_id",
    "listing_name",
    "property_type",
    "price",
    "availability_365",
)

GRAPH_LAYER = "graph"


def _build_nodes(df: DataFrame, id_col: str, *properties: str) -> DataFrame:
    """Build one node per non-null id, resolving property conflicts with the minimum value."""
    non_null_df = df.filter(F.isnotnull(id_col))
    if not properties:
        return non_null_df.select(id_col).distinct()
    return non_null_df.groupBy(id_col).agg(
        *(F.min(name).alias(name) for name in properties)
    )


def _build_edges(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    return df.select(source_col, target_col).filter(has_field(source_col, target_col))


def listing_graph(listings_df: DataFrame) -> PropertyGraph:
    """Build a property graph from listings, with one edge per distinct pair of non-null ids."""

    def explode_distinct(array_col: str, alias: str) -> DataFrame:
        # Listing ids are unique, so deduplicating within each array is enough and avoids a shuffle.
        return listings_df.select(
            "listing_id", F.explode(F.array_distinct(array_col)).alias(alias)
        )

    amenities_df = explode_distinct("amenities", "amenity")
    listing_reviews_df = explode_distinct("reviews.review_id", "review_id")
    reviews_df = listings_df.select(F.inline("reviews"))
    nodes = {
        "Listing": listings_df.select(*LISTING_COLUMNS, "bedrooms"),
        "Host": _build_nodes(listings_df, "host_id", "host_location"),
        "Neighborhood": _build_nodes(
            listings_df, "neighborhood_id", "neighborhood_name"
        ),
        "Amenity": _build_nodes(amenities_df, "amenity"),
        "Review": _build_nodes(listing_reviews_df, "review_id"),
        "User": _build_nodes(reviews_df, "user_id", "user_name"),
    }
    wrote_edges_df = _build_edges(reviews_df, "user_id", "review_id")
    edges = {
        "HOSTS": _build_edges(listings_df, "host_id", "listing_id"),
        "IN_NEIGHBORHOOD": _build_edges(listings_df, "listing_id", "neighborhood_id"),
        "HAS": _build_edges(amenities_df, "listing_id", "amenity"),
        "REVIEWS": _build_edges(listing_reviews_df, "review_id", "listing_id"),
        "WROTE": wrote_edges_df.distinct(),
    }
    return PropertyGraph(nodes, edges, raw_edges={"WROTE": wrote_edges_df})


def open_graph(warehouse: Warehouse) -> PropertyGraph:
    """Load the latest version of the graph from the warehouse."""
    layer = warehouse.layer(GRAPH_LAYER)
    nodes, edges = (
        {
            name: layer.table(f"{kind}_{name.lower()}")
            for name in layer.current.report[f"{kind}s"]
        }
        for kind in ("node", "edge")
    )
    return PropertyGraph(nodes, edges)


def read_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Load the graph stored in `data_dir`, or build it from the listings there if none exists.

    A graph built from listings is lazy: only the tables that a query uses are computed.
    """
    if (warehouse := Warehouse(spark, data_dir)).has_layer(GRAPH_LAYER):
        return open_graph(warehouse)
    return listing_graph(read_table(spark, data_dir, "listings"))


def write_graph(warehouse: Warehouse, graph: PropertyGraph) -> PropertyGraph:
    """Overwrite the warehouse's graph and return a graph backed by the written tables.

    Raises `IntegrityError` without publishing if there is a duplicate node id or a dangling edge.
    """
    table_names = {label: f"node_{label.lower()}" for label in graph.nodes}
    table_names |= {edge_type: f"edge_{edge_type.lower()}" for edge_type in graph.edges}
    with warehouse.layer(GRAPH_LAYER).draft() as draft:
        draft.report = {"nodes": list(graph.nodes), "edges": list(graph.edges)}
        tables = draft.replace(
            {table_names[name]: df for name, df in graph.tables().items()}
        )
        stored_graph = PropertyGraph(
            {label: tables[table_names[label]] for label in graph.nodes},
            {edge_type: tables[table_names[edge_type]] for edge_type in graph.edges},
        )
        if violation := stored_graph.broken_ids().agg(F.min(F.struct("*"))).first()[0]:
            raise IntegrityError(
                f"{violation.label} {violation.id!r} has {violation.nodes} nodes"
            )
    return stored_graph


def build_listing_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write listings as six node and five edge tables; return counts and an 'ALL' node total."""
    graph = write_graph(Warehouse(spark, output_dir), read_graph(spark, data_dir))
    node_counts_df = (
        count_rows("name", total=graph.nodes)
        .rollup("name")
        .agg(F.sum("total").alias("total"))
    )
    edge_counts_df = count_rows("name", total=graph.edges)
    return union_with_label(
        {"node": node_counts_df.fillna({"name": "ALL"}), "edge": edge_counts_df}, "kind"
    )


def graph_detach_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    label: str = "Listing",
    condition: str | None = "availability_365 = 0",
) -> DataFrame:
    """Delete listings with zero availability and their incident edges, then write the graph.

    Pass a `label` and SQL `condition` to delete other nodes. `condition=None` empties the graph.
    """
    source_graph = read_graph(spark, data_dir)
    pruned_graph = source_graph.detach_delete(
        {label: F.expr(condition)} if condition else None
    )
    stored_graph = write_graph(Warehouse(spark, output_dir), pruned_graph)
    counts = {
        "node": count_rows(
            "name", total_before=source_graph.nodes, total_after=stored_graph.nodes
        ),
        "edge": count_rows(
            "name", total_before=source_graph.edges, total_after=stored_graph.edges
        ),
    }
    return union_with_label(counts, "kind").selectExpr(
        "kind",
        "name",
        "total_before",
        "total_before - total_after AS deleted",
        "total_after",
    )
