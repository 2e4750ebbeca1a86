from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strataweave.operators import connectivity
from strataweave.operators.graph import PropertyGraph
from strataweave.operators.integrity import IntegrityError
from strataweave.plans import films, listings
from strataweave.plans.listings.graph import read_graph, write_graph
from strataweave.session import create_local_df
from tests.support import assert_same_rows, physical_plan, run_sql

MEMBERSHIP_SCHEMA = "member string, group string"


def build_adjacency_list(memberships):
    groups = defaultdict(set)
    neighbours = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    for member, group in memberships:
        neighbours[member] |= groups[group]
    return neighbours


def search(neighbours, source):
    distances, queue = {source: 0}, [source]
    for member in queue:
        for neighbour in neighbours[member]:
            if neighbour not in distances:
                distances[neighbour] = distances[member] + 1
                queue.append(neighbour)
    return distances


def find_connected_components(memberships):
    neighbours = build_adjacency_list(memberships)
    rows_by_member = {}
    for member in sorted(neighbours):
        if member not in rows_by_member:
            component = search(neighbours, member)
            rows_by_member |= {
                node: (node, member, len(component)) for node in component
            }
    return rows_by_member.values()


def read_credits(data_dir):
    query = (
        "SELECT DISTINCT nconst, tconst FROM title_principals WHERE nconst IS NOT NULL"
    )
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def make_chain_memberships(prefix, length):
    return [
        (f"{prefix}{n + offset:04}", f"{prefix}{n}")
        for n in range(length)
        for offset in (0, 1)
    ]


def test_collaboration_components_match_bfs(spark, data_dir):
    assert_same_rows(
        films.collaboration_components(spark, data_dir),
        find_connected_components(read_credits(data_dir)),
    )


def test_collaboration_distances_match_bfs_from_most_credited_person(spark, data_dir):
    credits = read_credits(data_dir)
    title_counts = Counter(person for person, _ in credits)
    source = min(
        title_counts, key=lambda person: (-title_counts[person], person), default=None
    )
    distances = search(build_adjacency_list(credits), source)
    expected = [(person, distances.get(person)) for person in title_counts]
    assert_same_rows(films.collaboration_distance(spark, data_dir), expected)


def test_connected_components_of_long_chain_clique_and_isolated_node(spark):
    memberships = [
        *make_chain_memberships("a", 500),
        *((f"b{n}", "crowd") for n in range(300)),
        ("crowd", "own"),
    ]
    components_df = connectivity.connected_components(
        create_local_df(spark, memberships, MEMBERSHIP_SCHEMA)
    )
    assert_same_rows(components_df, find_connected_components(memberships))


def test_shortest_distances_cover_all_reachable_nodes(spark, monkeypatch):
    monkeypatch.setattr(connectivity, "LEVELS_PER_MERGE", 4)
    memberships = create_local_df(
        spark, [*make_chain_memberships("a", 12), ("b", "apart")], MEMBERSHIP_SCHEMA
    )
    distances_df = connectivity.compute_shortest_distances(
        memberships, memberships.filter("member = 'a0000'")
    )
    assert_same_rows(distances_df, [*((f"a{n:04}", n) for n in range(13)), ("b", None)])


def test_count_paths_matches_reverse_path_enumeration(spark, hostile_dir):
    graph = read_graph(spark, hostile_dir)
    node_filters = {
        "Amenity": F.col("amenity") != "",
        "Listing": F.col("bedrooms") == 3,
    }
    expected_df = (
        graph.paths("User", ["WROTE", "REVIEWS", "HAS"], node_filters)
        .groupBy("user_id")
        .count()
    )
    path_counts = graph.count_paths(
        "Amenity", ["HAS", "REVIEWS", "WROTE"], node_filters
    ).collect()
    assert path_counts
    assert_same_rows(path_counts, expected_df)


def test_paths_rejects_disconnected_pattern(spark, hostile_dir):
    with pytest.raises(ValueError, match="WROTE does not lead from Listing"):
        read_graph(spark, hostile_dir).paths("Host", ["HOSTS", "WROTE"])


@pytest.mark.parametrize(
    ("hosts", "flaw"), [(["h", "h"], "has 2 nodes"), (["l"], "has 0 nodes")]
)
def test_graph_with_duplicate_or_missing_nodes_is_not_published(
    spark, warehouse, hosts, flaw
):
    nodes = {
        "Host": create_local_df(spark, [(host,) for host in hosts], "host_id string"),
        "Listing": create_local_df(spark, [("l",), ("h",)], "listing_id string"),
    }
    edges = {
        "HOSTS": create_local_df(
            spark, [("h", "l")], "host_id string, listing_id string"
        )
    }
    with pytest.raises(IntegrityError, match=f"Host 'h' {flaw}"):
        write_graph(warehouse, PropertyGraph(nodes, edges))
    assert not warehouse.layer("graph").current.tables


def test_detach_delete_without_condition_empties_graph(spark, hostile_dir):
    counts = listings.graph_detach_delete(spark, hostile_dir, condition=None).collect()
    assert len(counts) == 11
    assert all(row.total_before == row.deleted > row.total_after == 0 for row in counts)


def test_stored_graph_needs_no_source_data_and_pushes_down_start_filter(
    spark, sample_dir, warehouse
):
    initial_df = listings.stored_graph_lookups(spark, sample_dir, warehouse.location)
    reloaded_df = listings.stored_graph_lookups(spark, warehouse.location)
    scans = [
        line for line in physical_plan(reloaded_df).splitlines() if "edge_hosts" in line
    ]
    assert scans and all("EqualTo(host_id,1000000000)" in scan for scan in scans)
    assert_same_rows(reloaded_df, initial_df)

    graph = read_graph(spark, warehouse.location)
    start_filter = F.col("listing_id") == "1000000333"
    order_by = [F.asc_nulls_last("user_name"), "user_id"]
    users_df = graph.first_paths(
        "Listing", ["REVIEWS", "WROTE"], order_by, 10, {"Listing": start_filter}
    )
    expected_df = initial_df.filter("lookup_name = 'listing'").select(
        "position", "node_id"
    )
    assert_same_rows(users_df.select("position", "user_id"), expected_df)
