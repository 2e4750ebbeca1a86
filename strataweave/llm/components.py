"""Connected components over integer node IDs, using repeated per-partition graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataweave.llm.buffers import mix64
from strataweave.operators.joins import lookup_join
from strataweave.sinks.scratch import Scratch

LINKS_PER_TASK = 1 << 20


def _label_local_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with its component's minimum node. `edges` has shape (2, n)."""
    parents = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents


def _emit_stars(
    batches: Iterator[pa.RecordBatch], seed: int | None
) -> Iterator[pa.RecordBatch]:
    """Emit each `node` in the partition with the `hub` of its local component.

    The hub is the minimum node ID, or a random node if a seed is given. Random hubs also contract
    chains of increasing IDs.
    """
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        ids = np.concatenate(edges, axis=1).ravel()
        priorities = (
            ids if seed is None else mix64(ids.view(np.uint64) + np.uint64(seed))
        )
        _, first_indices, local_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        hubs = _label_local_components(local_ids.reshape(2, -1), len(first_indices))
        yield pa.record_batch(
            {"node": ids[first_indices], "hub": ids[first_indices][hubs]}
        )


def _contract_to_stars(edges: DataFrame, num_tasks: int, seed: int | None) -> DataFrame:
    partitioned = (
        edges.repartition(num_tasks, "a", "b") if num_tasks > 1 else edges.coalesce(1)
    )
    return partitioned.select("a", "b").mapInArrow(
        partial(_emit_stars, seed=seed), "node long, hub long"
    )


def find_connected_components(
    edges: DataFrame,
    scratch: Scratch,
    edges_per_task: int = LINKS_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Map each `node` in the materialized edges (`a`, `b`) to its `component` (minimum node ID).

    Each task contracts its partition into star graphs. A node in multiple stars connects their
    hubs, and this smaller graph is solved recursively. Each task processes at most roughly
    `edges_per_task` edges.
    """
    num_tasks = math.ceil(edges.count() / edges_per_task)
    if num_tasks <= 1:
        return scratch.materialize(
            _contract_to_stars(edges, 1, None).toDF("node", "component")
        )

    stars = (
        _contract_to_stars(edges, num_tasks, seed)
        .groupBy("node")
        .agg(F.collect_set("hub").alias("hubs"))
    )
    stars = scratch.materialize(stars.withColumn("hub", F.array_min("hubs")))
    hub_edges = stars.select(
        F.col("hub").alias("a"), F.explode("hubs").alias("b")
    ).filter("a != b")
    hub_roots = find_connected_components(
        scratch.materialize(hub_edges.distinct()), scratch, edges_per_task, seed + 1
    )
    joined = lookup_join(
        stars.select("node", "hub"), hub_roots.toDF("hub", "root"), "hub", "left"
    )
    node_roots = scratch.materialize(
        joined.select("node", F.coalesce("root", "hub").alias("root"))
    )
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return scratch.materialize(
        lookup_join(node_roots, component_ids, "root").drop("root")
    )
