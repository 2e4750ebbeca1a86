"""Naive DuckDB reference queries that compute the expected results for the listing job tests."""

from strataweave.plans.duckdb_sql import top_n_sql, top_n_per_group_sql, union_all

_GRAPH_CTES = """
    WITH entries AS (
        SELECT listing_id, availability_365, unnest(reviews, recursive := true) FROM listings),
    features AS (SELECT listing_id, availability_365, unnest(amenities) AS amenity FROM listings),
    users AS (
        SELECT user_id, min(user_name) AS user_name FROM entries
        WHERE user_id IS NOT NULL GROUP BY ALL),
    neighborhoods AS (
        SELECT neighborhood_id, min(neighborhood_name) AS neighborhood_name,
               count(*) AS listing_count
        FROM listings WHERE neighborhood_id IS NOT NULL GROUP BY ALL),
    paths AS (
        SELECT listing_id, user_id, user_name
        FROM (SELECT DISTINCT review_id, listing_id FROM entries)
        JOIN (SELECT DISTINCT review_id, user_id FROM entries) USING (review_id)
        JOIN users USING (user_id))
"""

# One entry per node label or edge type: (kind, name, source table, id columns).
_GRAPH_ELEMENTS = (
    ("node", "Listing", "listings", ["listing_id"]),
    ("node", "Host", "listings", ["host_id"]),
    ("node", "Neighborhood", "listings", ["neighborhood_id"]),
    ("node", "Amenity", "features", ["amenity"]),
    ("node", "Review", "entries", ["review_id"]),
    ("node", "User", "entries", ["user_id"]),
    ("edge", "HOSTS", "listings", ["host_id", "listing_id"]),
    ("edge", "IN_NEIGHBORHOOD", "listings", ["listing_id", "neighborhood_id"]),
    ("edge", "HAS", "features", ["listing_id", "amenity"]),
    ("edge", "REVIEWS", "entries", ["review_id", "listing_id"]),
    ("edge", "WROTE", "entries", ["user_id", "review_id"]),
)

PRUNED_GRAPH_COUNTS = _GRAPH_CTES + union_all(
    f"""
    SELECT '{kind}' AS kind, '{name}' AS name, count(*) AS total_before,
           count(*) FILTER (goes) AS deleted, total_before - deleted AS total_after
    FROM (SELECT DISTINCT COLUMNS({id_cols}), {"listing_id" in id_cols} AND availability_365 = 0 AS goes
          FROM {table} WHERE COLUMNS({id_cols}) IS NOT NULL)"""
    for kind, name, table, id_cols in _GRAPH_ELEMENTS
)

GRAPH_COUNTS = f"""
    WITH counted AS (SELECT kind, name, total_before AS total FROM ({PRUNED_GRAPH_COUNTS}))
    SELECT * FROM counted
    UNION ALL
    SELECT 'node', 'ALL', sum(total)::BIGINT FROM counted WHERE kind = 'node'"""

CONFLICTING_NODES = _GRAPH_CTES + union_all(
    f"""
    SELECT '{label}' AS label, {id_col} AS node_id, count(DISTINCT [{value_col}]) AS variants,
           count(*) AS occurrences
    FROM {table} WHERE {id_col} IS NOT NULL GROUP BY ALL HAVING variants > 1"""
    for label, table, id_col, value_col in (
        ("Host", "listings", "host_id", "host_location"),
        ("Neighborhood", "listings", "neighborhood_id", "neighborhood_name"),
        ("User", "entries", "user_id", "user_name"),
    )
)

HOSTS_PER_LOCATION = """
    SELECT host_location, count(*) AS hosts
    FROM (SELECT min(host_location) AS host_location FROM listings
          WHERE host_id IS NOT NULL GROUP BY host_id)
    GROUP BY ALL"""

_LISTING_COLUMNS = "listing_id, listing_name, property_type, price, availability_365"
CHEAPEST_PER_HOST = top_n_per_group_sql(
    "host_id",
    f"SELECT host_id, {_LISTING_COLUMNS} FROM listings WHERE host_id IS NOT NULL",
    "price NULLS LAST, listing_id",
    10,
)
CHEAPEST_PER_NEIGHBORHOOD = _GRAPH_CTES + top_n_per_group_sql(
    "neighborhood_name",
    f"""SELECT n.neighborhood_name, {_LISTING_COLUMNS}
        FROM listings JOIN neighborhoods n USING (neighborhood_id)
        WHERE bedrooms = 3 AND n.neighborhood_name IS NOT NULL""",
    "price NULLS LAST, listing_id",
    5,
)

FIRST_USERS_PER_LISTING = _GRAPH_CTES + top_n_per_group_sql(
    "listing_id", "SELECT * FROM paths", "user_name NULLS LAST, user_id", 10
)
FIRST_USERS_FOR_AMENITY = _GRAPH_CTES + top_n_sql(
    """SELECT user_id, user_name FROM paths
       WHERE listing_id IN (SELECT listing_id FROM features WHERE amenity = 'Washer / Dryer')""",
    "user_name NULLS LAST, user_id",
    10,
)

NEIGHBORHOOD_AMENITIES = """
    SELECT neighborhood_id, amenity, count(DISTINCT listing_id) AS listing_count
    FROM (SELECT *, unnest(amenities) AS amenity FROM listings)
    WHERE neighborhood_id IS NOT NULL AND amenity IS NOT NULL GROUP BY ALL"""

TOP_AMENITIES = _GRAPH_CTES + top_n_sql(
    """SELECT amenity, count(DISTINCT listing_id) AS listing_count FROM features
       WHERE amenity IS NOT NULL GROUP BY ALL""",
    "listing_count DESC, amenity",
    5,
)
TOP_NEIGHBORHOODS = _GRAPH_CTES + top_n_sql(
    "SELECT * FROM neighborhoods", "listing_count DESC, neighborhood_id", 5
)

SINGLE_NODE_LOOKUPS = f"""
    SELECT 'host' AS lookup_name, position, listing_id AS node_id, listing_name AS node_name,
           property_type, price, availability_365
    FROM ({CHEAPEST_PER_HOST}) WHERE host_id = '1000000000'
    UNION ALL
    SELECT 'neighborhood', position, {_LISTING_COLUMNS} FROM ({CHEAPEST_PER_NEIGHBORHOOD})
    WHERE neighborhood_name = (
        SELECT min(neighborhood_name) FROM listings WHERE neighborhood_id = 'Z00000')
    UNION ALL
    SELECT 'listing', position, user_id, user_name, NULL, NULL, NULL
    FROM ({FIRST_USERS_PER_LISTING}) WHERE listing_id = '1000000333'"""
