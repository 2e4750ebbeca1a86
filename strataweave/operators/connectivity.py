"""Connected components and shortest distances for members linked by shared groups.

The input has `member` and `group` columns. Groups are never expanded into all member pairs, so the
cost is linear in group size. Each iteration is materialized to shared storage, which truncates the
query plan and preserves progress if an executor is lost.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataweave.operators.census import union_all
from strataweave.operators.joins import lookup_join, semi_join
from strataweave.sinks.scratch import Scratch, materialize

# Merge completed BFS levels once there are this many, to keep the final query plan small.
LEVELS_PER_MERGE = 32


def _relabel_nodes(rows: DataFrame, leaders: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in `columns` with its leader, if it has one."""
    relabelled_df = rows
    for column in columns:
        lookup_df = leaders.toDF(column, "_leader")
        joined_df = lookup_join(
            relabelled_df, lookup_df, column, "left", keys_like=rows
        )
        relabelled_df = joined_df.withColumn(
            column, F.coalesce("_leader", column)
        ).drop("_leader")
    return relabelled_df


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    normalized_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized_df.filter("a != b").distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick the highest-degree node among each node and its neighbours, breaking ties by hash."""
    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "leader")
    )
    degrees = directed_edges.groupBy("leader").count()
    candidates = union_all(
        [
            lookup_join(directed_edges, degrees, "leader"),
            degrees.withColumn("node", F.col("leader")),
        ]
    )
    best_candidate = F.max(
        F.struct("count", F.xxhash64(F.lit(seed), "leader"), "leader")
    )
    return candidates.groupBy("node").agg(best_candidate["leader"].alias("leader"))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each `member` with its `component` (the smallest member id) and component `size`.

    Each iteration contracts every node into a leader, leaving only the edges between leaders. A hub
    absorbs all its neighbours in one iteration. Ties are broken with a new seed each time, which
    halves a chain on average, so even long chains converge in O(log n) iterations.
    """
    with Scratch(memberships.sparkSession) as scratch:
        min_members = memberships.groupBy("group").agg(F.min("member").alias("b"))
        star_edges = lookup_join(memberships, min_members, "group").withColumnRenamed(
            "member", "a"
        )
        edges = scratch.materialize(_simplify_graph(star_edges))
        leader_mappings = []
        while not edges.isEmpty():
            leaders = scratch.materialize(
                _elect_leaders(edges, seed=len(leader_mappings))
            )
            leader_mappings.append(leaders)
            edges = scratch.materialize(
                _simplify_graph(_relabel_nodes(edges, leaders, "a", "b"))
            )

        labelled_df = (
            memberships.select("member").distinct().withColumn("root", F.col("member"))
        )
        if leader_mappings:
            # Resolve in reverse so each mapping is joined only to the smaller ones after it.
            roots = leader_mappings.pop()
            while leader_mappings:
                roots = _relabel_nodes(leader_mappings.pop(), roots, "leader")
            labelled_df = _relabel_nodes(labelled_df, roots, "root")
        labelled_df = materialize(labelled_df)

    components = labelled_df.groupBy("root").agg(
        F.min("member").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labelled_df, components, "root").drop("root")


def compute_shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `member` with its shortest `distance` from `sources`, in shared-group hops.

    The distance is null for unreachable members. The search is breadth-first and carries forward
    only the memberships of unvisited members, so each level is cheaper than the last.
    """

    def mark_reached(rows: DataFrame, members: DataFrame) -> DataFrame:
        reached_df = (
            members.select("member").distinct().withColumn("reached", F.lit(True))
        )
        return lookup_join(rows.select("member", "group"), reached_df, "member", "left")

    with Scratch(memberships.sparkSession) as scratch:
        level_df = scratch.materialize(mark_reached(memberships, sources))
        distance_dfs = []
        for distance in count():
            frontier_df, unvisited_df = level_df.filter("reached"), level_df.filter(
                F.isnull("reached")
            )
            if frontier_df.isEmpty():
                break
            distance_dfs.append(
                frontier_df.select("member", F.lit(distance).alias("distance"))
            )
            if len(distance_dfs) == LEVELS_PER_MERGE:
                distance_dfs = [scratch.materialize(union_all(distance_dfs).distinct())]
            neighbours = semi_join(unvisited_df, frontier_df, "group")
            level_df = scratch.materialize(mark_reached(unvisited_df, neighbours))
        distance_dfs.append(
            unvisited_df.select("member", F.lit(None).cast("int").alias("distance"))
        )
        return materialize(union_all(distance_dfs).distinct())
