"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots, ordered by distance; nearby vectors have similar
orderings. Vectors with the same nearest pivot form a Voronoi *cell*. Cells are concatenated and
split into *shards* of bounded size, so dense regions and heavily duplicated vectors span many shards.

Within a shard, each pivot has an inverted file of the vectors indexed under it. A query reads the
files for its own pivots, ranks the shard by Spearman's footrule, and reranks candidates by exact
distance until the results stop improving.

A query first searches one shard of its own cell. Those results set a search radius, and cells
outside that radius are pruned with no loss of recall. The more clustered the vectors are, the more
cells are pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataweave.llm.buffers import lengths_to_offsets, concat_ranges
from strataweave.llm.execution import staged_work
from strataweave.operators.joins import lookup_join
from strataweave.session import create_local_df
from strataweave.sinks.scratch import materialize

_ROWS_PER_BATCH = 1024
# Tolerance for floating-point error at cell boundaries, relative to the squared norm.
_ROUNDING_TOLERANCE = 1e-6
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexConfig:
    """Index settings: sample `pivots` vectors and index each row under its `prefix` nearest pivots.

    Each task holds about `shard_rows` indexed rows and the same number of queries.
    """

    pivots: int = 1024
    prefix: int = 64
    shard_rows: int = 8192

    def __post_init__(self) -> None:
        if min(self.pivots, self.prefix, self.shard_rows) < 1 or self.pivots > 1 << 15:
            raise ValueError(
                "all sizes must be positive, and a pivot's number must fit a smallint"
            )


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to a double or int matrix, zero-padded to at least `width` columns."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros(
        (len(lists), lengths.max(initial=width)), np.result_type(values, np.int32)
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _compute_distance_scores(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return `(|v - p|^2 - |v|^2) / 2` for each vector `v` and pivot `p`."""
    return (pivots**2).sum(axis=1) / 2 - vectors[:, : pivots.shape[1]] @ pivots.T


def _sort_pivots_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Sort pivots by their permutation of a few reference pivots, so nearby cells share shards."""
    permutations = np.argsort(
        _compute_distance_scores(pivots, pivots[: math.isqrt(len(pivots))]), axis=1
    ).tolist()
    return pivots[sorted(range(len(pivots)), key=permutations.__getitem__)]


def find_candidate_cells(
    queries: np.ndarray, radii: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return a query-by-pivot mask of cells that may contain a vector within the query's radius.

    A cell lies entirely beyond the hyperplane midway between its pivot and the query's nearest one.
    """
    scores = _compute_distance_scores(queries, pivots)
    nearest = pivots[scores.argmin(axis=1)]
    pivot_sq_distances = 2 * _compute_distance_scores(nearest, pivots) + (
        nearest**2
    ).sum(axis=1, keepdims=True)
    tolerance = _ROUNDING_TOLERANCE * ((pivots**2).sum(axis=1).max() + np.abs(scores))
    margins = scores - scores.min(axis=1, keepdims=True) - tolerance
    return ~(margins > radii[:, None] * np.sqrt(pivot_sq_distances + tolerance))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def _emit_permutations(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, prefix: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        scores = _compute_distance_scores(
            _to_padded_matrix(batch["vector"], pivots.shape[1]), pivots
        )
        nearest = np.argsort(scores, axis=1)[:, :prefix].astype(np.int16)
        offsets = np.arange(len(batch) + 1) * nearest.shape[1]
        yield batch.append_column(
            "pivots", pa.ListArray.from_arrays(offsets, nearest.ravel())
        )


def _emit_routes(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    cell_starts: np.ndarray,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Add the first and last shard of each non-empty cell within a query's `radius`."""
    shard_bounds = {
        "firsts": cell_starts[:-1] // shard_rows,
        "lasts": (cell_starts[1:] - 1) // shard_rows,
    }
    for batch in _split_batches(batches):
        queries = _to_padded_matrix(batch["vector"], pivots.shape[1])
        radii = batch["radius"].to_numpy()
        is_candidate = find_candidate_cells(queries, radii, pivots) & (
            np.diff(cell_starts) > 0
        )
        offsets = lengths_to_offsets(is_candidate.sum(axis=1))
        cells = np.nonzero(is_candidate)[1]
        for name, shards in shard_bounds.items():
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(offsets, shards[cells])
            )
        yield batch


class InvertedFiles:
    """Inverted index from each pivot to the rows whose prefix contains it and its rank in each."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._size, self._prefix = permutations.shape
        postings = np.argsort(permutations, axis=None, kind="stable").astype(np.int32)
        self._rows, self._places = np.divmod(postings, self._prefix)
        self._lengths = np.bincount(permutations.ravel(), minlength=pivots)
        self._starts = lengths_to_offsets(self._lengths)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance, ranking missing pivots just past the prefix."""
        lengths = self._lengths[permutation]
        postings = concat_ranges(self._starts[permutation], lengths)
        query_ranks = np.repeat(np.arange(len(permutation)), lengths)
        max_ranks = np.maximum(self._places[postings], query_ranks)
        overlap_scores = np.bincount(
            self._rows[postings], self._prefix - max_ranks, self._size
        )
        return self._prefix * (self._prefix + 1) - 2 * overlap_scores.astype(np.int64)


def _rerank(
    query: np.ndarray, vectors: np.ndarray, ranking: np.ndarray, k: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` rows and exact distances, stopping once a batch brings no improvement."""
    top_rows, top_distances = ranking[:0], np.zeros(0)
    for start in range(0, len(ranking), step):
        rows = ranking[start : start + step]
        candidates = np.concatenate([top_rows, rows])
        distances = np.concatenate(
            [top_distances, np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))]
        )
        nearest = np.lexsort((candidates, distances))[:k]
        if nearest.max() < len(top_rows):
            break
        top_rows = candidates[nearest]
        top_distances = distances[nearest]
    return top_rows, top_distances


def _search_shard(
    shard: pa.Table, queries: pa.Table, pivots: int, k: int, step: int
) -> pa.Table:
    if not len(shard) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    row_indices = np.arange(len(shard))
    inverted_index = InvertedFiles(_to_padded_matrix(shard["pivots"], 0), pivots)
    vectors = _to_padded_matrix(
        pa.chunked_array(shard["vector"].chunks + queries["vector"].chunks), 0
    )
    query_ids = queries["vec_id"].to_numpy()
    radii = queries["radius"].to_numpy()
    query_rows = zip(
        query_ids, radii, vectors[len(ids) :], _to_padded_matrix(queries["pivots"], 0)
    )
    results = []
    for query_id, radius, query, permutation in query_rows:
        ranking = np.sort(
            inverted_index.footrule(permutation) * len(ids) + row_indices
        ) % len(ids)
        top_rows, distances = _rerank(
            query, vectors, ranking[ids[ranking] != query_id], k, step
        )
        in_radius = distances <= radius
        results.append(
            (
                np.full(in_radius.sum(), query_id),
                ids[top_rows[in_radius]],
                distances[in_radius],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, nonzero vector. Floats are upcast only at compute time."""
    is_float32 = dict(embeddings.dtypes).get("embedding") == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _with_permutations(df: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    map_fn = partial(_emit_permutations, pivots=pivots, prefix=prefix)
    return df.mapInArrow(map_fn, f"{df.schema.toDDL()}, pivots array<smallint>")


def _with_shards(df: DataFrame, cell_starts: np.ndarray, shard_rows: int) -> DataFrame:
    """Add `shard` by hashing each row to a position in its cell. The layout has one row per pivot."""
    cells = zip(
        range(len(cell_starts)), cell_starts.tolist(), np.diff(cell_starts).tolist()
    )
    layout = create_local_df(
        df.sparkSession, list(cells), "cell int, start long, size long"
    )
    position = F.col("start") + F.pmod(
        F.xxhash64("vec_id"), F.greatest("size", F.lit(1))
    )
    joined = df.join(F.broadcast(layout), F.get("pivots", 0) == F.col("cell"))
    return joined.select(*df.columns, F.floor(position / shard_rows).alias("shard"))


@dataclass(frozen=True)
class PermutationIndex:
    """Embedding index backed by stored `entries` (`vec_id`, `vector`, nearest `pivots`, `shard`).

    Embeddings and queries have `vec_id` and `embedding` columns. Rows with a null id are ignored,
    as are vectors that are null, empty or all zeros, or that contain a null or non-finite value.
    Shorter vectors are zero-padded. Duplicate rows are indexed separately.
    """

    entries: DataFrame
    pivots: np.ndarray
    cell_starts: np.ndarray
    shape: IndexConfig

    @classmethod
    def build(
        cls, embeddings: DataFrame, config: IndexConfig = IndexConfig()
    ) -> "PermutationIndex":
        """Index all valid rows, using a deterministic sample of the distinct vectors as pivots."""
        vectors = _filter_valid_embeddings(embeddings)
        hashed = vectors.withColumn("lot", F.xxhash64("vector"))
        sampled_hashes = (
            hashed.select("lot").distinct().orderBy("lot").limit(config.pivots)
        )
        sample = hashed.join(F.broadcast(sampled_hashes), "lot", "semi").dropDuplicates(
            ["lot"]
        )
        pivots = _sort_pivots_by_proximity(
            _to_padded_matrix(sample.toArrow().sort_by("lot")["vector"], 0)
        )
        entries = materialize(_with_permutations(vectors, pivots, config.prefix))
        cell_sizes = dict(entries.groupBy(F.get("pivots", 0)).count().collect())
        cell_starts = lengths_to_offsets(
            [cell_sizes.get(cell, 0) for cell in range(len(pivots))]
        )
        return cls(
            _with_shards(entries, cell_starts, config.shard_rows),
            pivots,
            cell_starts,
            config,
        )

    def search(
        self, queries: DataFrame, k: int = 10, rerank_step: int = 256
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, one-based `rank`, `vec_id`, `score`.

        The score is the Euclidean distance in double precision, and ties go to the smaller id.
        Entries with the query's id are excluded. Queries are deduplicated by id, keeping the
        lexicographically smallest vector. A larger `rerank_step` trades speed for recall.
        """
        unique_queries = (
            _filter_valid_embeddings(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        unique_queries = _with_permutations(
            unique_queries, self.pivots, self.shape.prefix
        )
        with staged_work(queries.sparkSession) as scratch:
            initial_probes = scratch.materialize(
                _with_shards(unique_queries, self.cell_starts, self.shape.shard_rows)
            )
            unbounded_probes = initial_probes.withColumn("radius", F.lit(math.inf))
            initial_results = scratch.materialize(
                self._visit(unbounded_probes, k, rerank_step)
            )
            routes = scratch.materialize(
                self._routes(initial_probes, initial_results, k)
            )
            shard_ranges = F.zip_with(
                "firsts", "lasts", lambda first, last: F.sequence(first, last)
            )
            other_shards = F.explode(
                F.array_except(F.flatten(shard_ranges), F.array("shard"))
            )
            results = initial_results.union(
                self._visit(routes.withColumn("shard", other_shards), k, rerank_step)
            )
            rank = F.row_number().over(
                Window.partitionBy("query_id").orderBy("score", "vec_id")
            )
            ranked = results.select("query_id", rank.alias("rank"), "vec_id", "score")
            return materialize(ranked.filter(F.col("rank") <= k))

    def _routes(
        self, queries: DataFrame, initial_results: DataFrame, k: int
    ) -> DataFrame:
        """Add the `radius` covering each query's `k` initial results and the shard ranges within it."""
        radius = F.when(F.count("*") >= k, F.max("score")).alias("radius")
        radii = initial_results.groupBy(F.col("query_id").alias("vec_id")).agg(radius)
        bounded_queries = queries.join(radii, "vec_id", "left").fillna(
            {"radius": math.inf}
        )
        layout = {"cell_starts": self.cell_starts, "shard_rows": self.shape.shard_rows}
        schema = (
            f"{bounded_queries.schema.toDDL()}, firsts array<long>, lasts array<long>"
        )
        return bounded_queries.mapInArrow(
            partial(_emit_routes, pivots=self.pivots, **layout), schema
        )

    def _visit(self, probes: DataFrame, k: int, step: int) -> DataFrame:
        """Search each probe's `shard`, replicating hot shards once per block of queries."""
        num_blocks = F.ceil(F.count("*") / self.shape.shard_rows).alias("blocks")
        block_counts = probes.groupBy("shard").agg(num_blocks)
        num_pivots = len(self.pivots)
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        query_block = F.pmod(F.hash("vec_id"), "blocks")
        replicas = self.entries.join(block_counts, "shard").withColumn(
            "block", all_blocks
        )
        salted_probes = lookup_join(probes, block_counts, "shard").withColumn(
            "block", query_block
        )
        shard_groups, query_groups = (
            df.drop("blocks").groupBy("shard", "block")
            for df in (replicas, salted_probes)
        )
        return shard_groups.cogroup(query_groups).applyInArrow(
            lambda shard, queries: _search_shard(shard, queries, num_pivots, k, step),
            "query_id long, vec_id long, score double",
        )
