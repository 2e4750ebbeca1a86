import math

import numpy as np
import pytest

from strataweave.llm.neighbours import (
    IndexConfig,
    InvertedFiles,
    PermutationIndex,
    find_candidate_cells,
)
from strataweave.llm.queries import nearest_embeddings
from strataweave.session import create_local_df
from tests.llm.corpus import stored, with_conflicting_columns
from tests.support import assert_same_rows


def nearest_by_brute_force(rows, query_ids, k=10):
    vectors = dict(rows)
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], v), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, distance


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    query, *rows = (rng.permutation(12)[:5].tolist() for _ in range(40))

    def get_pivot_ranks(prefix):
        return np.array(
            [prefix.index(pivot) if pivot in prefix else 5 for pivot in range(12)]
        )

    distances = InvertedFiles(np.array(rows), 12).footrule(np.array(query))
    assert distances.tolist() == [
        np.abs(get_pivot_ranks(row) - get_pivot_ranks(query)).sum() for row in rows
    ]


def generate_clustered_vectors(n_rows, n_clusters, width):
    rng = np.random.default_rng(2)
    centres = 10 * rng.normal(size=(n_clusters, width))
    return centres[rng.integers(n_clusters, size=n_rows)] + rng.normal(
        size=(n_rows, width)
    )


def test_pruning_skips_most_cells_but_keeps_all_vectors_within_radius():
    vectors = generate_clustered_vectors(2000, 20, 16)
    pivots, queries = vectors[:200], vectors[150:250]
    cells = np.linalg.norm(vectors[:, None] - pivots, axis=2).argmin(axis=1)
    distances = np.linalg.norm(queries[:, None] - vectors, axis=2)
    radii = np.sort(distances)[:, 10]
    candidate_mask = find_candidate_cells(queries, radii, pivots)
    assert (
        candidate_mask[:, cells][distances <= radii[:, None]].all()
        and candidate_mask.mean() < 0.1
    )
    assert find_candidate_cells(queries, np.full(100, math.inf), pivots).all()


def test_clustered_vectors_have_bounded_shard_sizes_and_full_recall(spark):
    rows = list(enumerate(generate_clustered_vectors(900, 12, 8).tolist()))
    embeddings_df = embeddings(spark, rows)
    index = PermutationIndex.build(
        embeddings_df, IndexConfig(pivots=64, prefix=8, shard_rows=50)
    )
    shard_sizes = [size for _, size in index.entries.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 900 and max(shard_sizes) < 75
    expected = nearest_by_brute_force(rows, range(0, 900, 9))
    assert_same_rows(index.search(embeddings_df.filter("vec_id % 9 = 0")), expected)


def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, data_root):
    rows = stored(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    expected = list(
        nearest_by_brute_force(
            rows, [row_id for row_id, _ in rows if row_id % 100 == 0]
        )
    )
    actual = nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    vectors = dict(rows)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


def test_shards_and_query_blocks_match_brute_force_with_duplicates_and_ties(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, rng.normal(size=4).tolist() if vec_id % 3 else [1.0] * 4)
        for vec_id in range(-20, 130)
    ]
    embeddings_df = embeddings(spark, [*rows, rows[1]])
    index = PermutationIndex.build(
        embeddings_df, IndexConfig(pivots=16, prefix=6, shard_rows=40)
    )
    expected = nearest_by_brute_force([*rows, rows[1]], dict(rows), k=3)
    assert_same_rows(index.search(embeddings_df, k=3), expected)


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    embeddings_df = embeddings(
        spark, [*enumerate(invalid_vectors), (None, [1.0]), (8, [3.0]), (9, [0.0, 4.0])]
    )
    assert_same_rows(
        PermutationIndex.build(embeddings_df).search(embeddings_df),
        [(8, 1, 9, 5.0), (9, 1, 8, 5.0)],
    )


def test_report_handles_small_and_empty_tables(spark, odd_corpus_dir, empty_corpus_dir):
    assert_same_rows(
        nearest_embeddings(spark, odd_corpus_dir), [(0, 1, 2, math.sqrt(2))]
    )
    assert nearest_embeddings(spark, empty_corpus_dir).collect() == []
