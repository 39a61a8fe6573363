from __future__ import annotations

import math

import numpy as np
import pytest

from feedloom.llm.collision_index import CollisionIndex, LSHParams
from feedloom.llm.neighbours import measure_recall, nearest_neighbours
from feedloom.llm.queries import nearest_embeddings
from feedloom.llm.tables import read_corpus_table
from tests.llm.support import with_extra_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows, stored_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("scale", [1e-20, 1.0, 1e20])
@pytest.mark.parametrize(("clusters", "most_verified"), [(1, 0.35), (40, 0.05)])
def test_index_achieves_high_recall_with_few_verified_candidates(
    scale, clusters, most_verified
):
    rng = np.random.default_rng(1)
    centres = 5 * rng.normal(size=(clusters, 32))
    points = scale * (
        centres[rng.integers(clusters, size=4_050)] + rng.normal(size=(4_050, 32))
    )
    queries, vectors = points[:50], points[50:]
    distances = CollisionIndex(vectors, LSHParams()).search(queries, 10)
    exact_distances = np.linalg.norm(queries[:, None] - vectors, axis=2)
    verified = ~np.isnan(distances)
    assert np.allclose(
        distances[verified], exact_distances[verified], rtol=1e-12, atol=0
    )
    assert (
        np.take_along_axis(verified, np.argsort(exact_distances)[:, :10], axis=1).mean()
        >= 0.95
    )
    assert verified.mean() <= most_verified


def test_recall_on_stored_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = {
        row["vec_id"]: row["embedding"] for row in stored_rows(data_dir, "embeddings")
    }
    result = nearest_embeddings(spark, data_dir)
    actual, hits = collect_sorted_rows(result), []
    for query_id in (vec_id for vec_id in embeddings if vec_id % 100 == 0):
        candidate_ids = embeddings.keys() - {query_id}
        exact_ranking = sorted(
            (math.dist(embeddings[query_id], embeddings[vec_id]), vec_id)
            for vec_id in candidate_ids
        )
        returned_ids = {row[2] for row in actual if row[0] == query_id}
        expected = [
            (vec_id, pytest.approx(dist, rel=1e-12))
            for dist, vec_id in exact_ranking
            if vec_id in returned_ids
        ]
        assert [row[1:] for row in actual if row[0] == query_id] == [
            (rank, *entry) for rank, entry in zip(range(1, 11), expected, strict=True)
        ]
        hits += [vec_id in returned_ids for _, vec_id in exact_ranking[:10]]
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    assert measure_recall(
        result, vectors.filter("vec_id % 100 = 0"), vectors
    ) == np.mean(hits)
    assert np.mean(hits) >= 0.9


def test_breaks_ties_by_smallest_id_across_shards(spark):
    rng = np.random.default_rng(2)
    rows = [
        (n, [1.0, 2.0, 3.0] if n % 3 else rng.normal(size=3).tolist())
        for n in range(600)
    ]
    vectors = create_df(spark, VECTOR_SCHEMA, rows)
    queries = vectors.filter("vec_id IN (1, 299, 599)")
    actual = nearest_neighbours(queries, vectors, k=3, shard_rows=100, block_rows=2)
    nearest = {1: (2, 4, 5), 299: (1, 2, 4), 599: (1, 2, 4)}
    assert_rows_equal(
        actual,
        [
            (q, rank, vec_id, 0.0)
            for q in nearest
            for rank, vec_id in enumerate(nearest[q], 1)
        ],
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [6.0, 8.0]),
        (2, [9.0, 9.0]),
        (3, [3.0, -1.0]),
    ]
    rows = [
        *valid_rows,
        (4, [1.0, 1.0, 1.0]),
        (None, [3.0, 4.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = with_extra_columns(
        create_df(spark, VECTOR_SCHEMA, rows), "id", "score", "rank", "shard"
    )
    max_distance = math.sqrt(90)
    nearest = {
        1: [(2, 5.0), (3, 5.0)],
        2: [(1, 5.0), (3, max_distance)],
        3: [(1, 5.0), (2, max_distance)],
    }
    expected = [
        (q, rank, *hit) for q in nearest for rank, hit in enumerate(nearest[q], 1)
    ]
    assert_rows_equal(nearest_neighbours(vectors, vectors), expected)
    assert nearest_neighbours(vectors, vectors.limit(0)).collect() == []
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []
