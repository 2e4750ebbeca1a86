"""A property graph stored as tables: one per node label and one per edge type.

The first column of a node table is its id, with a label-specific name such as `host_id`. An edge
table contains only the id columns of the two labels it connects. Ids therefore never collide across
labels, and edges can be traversed in either direction.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.operators.census import Tables, union_all
from strataweave.operators.joins import inner_join, lookup_join
from strataweave.operators.ranking import Order, top_k_of_copies, top_k_per_group


@dataclass(frozen=True)
class PropertyGraph:
    """A graph queried by path patterns: a `start` label and the edge types to traverse, `via`.

    `where` filters the nodes that a path may visit, by label. If an edge table requires a shuffle
    to compute, `raw_edges` holds its pre-shuffle rows, which are cheaper to sample for hot keys.
    """

    nodes: Tables
    edges: Tables
    raw_edges: Tables = field(default_factory=dict)

    def id_of(self, label: str) -> str:
        """Return the name of a label's id column."""
        return self.nodes[label].columns[0]

    def ends(self, edge_type: str) -> list[str]:
        """Return the two node labels that an edge type connects."""
        return [
            label
            for label in self.nodes
            if self.id_of(label) in self.edges[edge_type].columns
        ]

    def tables(self) -> Tables:
        return {**self.nodes, **self.edges}

    def broken_ids(self) -> DataFrame:
        """Return each `label` and `id` in use whose node count, `nodes`, is not exactly one.

        A count above one indicates a duplicate id, and zero indicates a dangling edge.
        """
        id_sources = [(label, df, 1) for label, df in self.nodes.items()]
        id_sources += [
            (end, df, 0) for name, df in self.edges.items() for end in self.ends(name)
        ]
        ids = union_all(
            df.select(
                F.lit(label).alias("label"),
                F.col(self.id_of(label)).cast("string").alias("id"),
                F.lit(node_count).alias("nodes"),
            )
            for label, df, node_count in id_sources
        )
        return (
            ids.groupBy("label", "id")
            .agg(F.sum("nodes").alias("nodes"))
            .filter("nodes != 1")
        )

    def paths(
        self, start: str, via: Sequence[str], where: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return one row of node ids per path. Start the pattern at its more selective end."""
        id_cols, hops = self._hops(start, via, where)
        paths, scans = hops[0], self._scans(via)
        for join_key, hop, left_scan, right_scan in zip(
            id_cols[1:], hops[1:], scans, scans[1:]
        ):
            paths = inner_join(
                paths, hop, join_key, left_like=left_scan, right_like=right_scan
            )
        return paths.select(*id_cols)

    def count_paths(
        self, start: str, via: Sequence[str], where: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return each end node's id and the number of `paths` to it (its degree, for one hop).

        Counts are aggregated after every hop, so the cost scales with edges rather than paths.
        """
        id_cols, hops = self._hops(start, via, where)
        path_counts = hops[0].groupBy(id_cols[1]).agg(F.count("*").alias("paths"))
        for src, dst, hop, scan in zip(
            id_cols[1:], id_cols[2:], hops[1:], self._scans(via[1:])
        ):
            joined_df = lookup_join(hop, path_counts, src, keys_like=scan)
            path_counts = joined_df.groupBy(dst).agg(F.sum("paths").alias("paths"))
        return path_counts

    def first_ends(
        self,
        start: str,
        via: Sequence[str],
        where: Mapping[str, Column],
        order: Order,
        k: int,
    ) -> DataFrame:
        """Return the end node of each of the top `k` paths across all matching start nodes."""
        end_label = self._labels(start, via)[-1]
        end_nodes = self.count_paths(start, via, where).join(
            self.nodes[end_label], self.id_of(end_label)
        )
        return top_k_of_copies(end_nodes, "paths", order, k)

    def first_paths(
        self,
        start: str,
        via: Sequence[str],
        order: Order,
        k: int,
        where: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the end nodes of the top `k` paths per start node, ranked by end node properties.

        The pattern is traversed backwards, keeping `k` end nodes per node. The result is exact: a
        path in the top `k` of its start node is also in the top `k` of every node along it.
        """
        id_cols, hops = self._hops(start, via, where)
        top_k_df = self.nodes[self._labels(start, via)[-1]]
        property_cols = top_k_df.columns
        for src, dst, hop, scan in reversed(
            list(zip(id_cols, id_cols[1:], hops, self._scans(via)))
        ):
            joined_df = lookup_join(hop, top_k_df, dst, keys_like=scan).select(
                src, *property_cols
            )
            top_k_df = top_k_per_group(joined_df, src, order, k)
        return top_k_df

    def detach_delete(
        self, where: Mapping[str, Column] | None = None
    ) -> "PropertyGraph":
        """Return the graph without the matching nodes and their edges. None matches all nodes."""
        if where is None:
            return PropertyGraph(
                {label: df.limit(0) for label, df in self.nodes.items()},
                {edge_type: df.limit(0) for edge_type, df in self.edges.items()},
            )
        nodes, edges = dict(self.nodes), dict(self.edges)
        for label, condition in where.items():
            id_col = self.id_of(label)
            deleted_ids = nodes[label].filter(condition).select(id_col)
            nodes[label] = nodes[label].filter(~condition.eqNullSafe(True))
            for name, scan in zip(self.edges, self._scans(list(self.edges))):
                if label in self.ends(name):
                    edges[name] = lookup_join(
                        edges[name], deleted_ids, id_col, "anti", keys_like=scan
                    )
        return PropertyGraph(nodes, edges, {**self.edges, **self.raw_edges})

    def _scans(self, edge_types: Sequence[str]) -> list[DataFrame]:
        return [self.raw_edges.get(name, self.edges[name]) for name in edge_types]

    def _labels(self, start: str, via: Sequence[str]) -> list[str]:
        labels = [start]
        for edge_type in via:
            next_labels = [
                label for label in self.ends(edge_type) if label != labels[-1]
            ]
            if len(next_labels) != 1 or next_labels[0] in labels:
                raise ValueError(
                    f"{edge_type} does not lead from {labels[-1]} to a new label"
                )
            labels += next_labels
        return labels

    def _hops(
        self, start: str, via: Sequence[str], where: Mapping[str, Column] | None
    ) -> tuple[list[str], list[DataFrame]]:
        """Return the id columns along a pattern and the filtered edges for each hop."""
        labels = self._labels(start, via)
        hops = [self.edges[edge_type] for edge_type in via]
        for label, condition in (where or {}).items():
            hop_index = max(labels.index(label) - 1, 0)
            id_col = self.id_of(label)
            allowed_ids = self.nodes[label].filter(condition).select(id_col)
            hops[hop_index] = lookup_join(hops[hop_index], allowed_ids, id_col, "semi")
        return [self.id_of(label) for label in labels], hops
