from __future__ import annotations

import math

import numpy as np
import pytest

from feedloom.llm.queries import near_duplicate_embeddings
from feedloom.llm.semantic_duplicates import semantic_duplicate_groups
from feedloom.llm.spherical_cells import fit_centroids, place
from feedloom.llm.vectors import normalize_rows
from tests.llm.support import reference_connected_components, with_extra_columns
from tests.support import assert_rows_equal, create_df, stored_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    neighbor_counts = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    return [
        (vec_id, neighbor_counts[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_separated_clusters_get_distinct_cells_without_cross_cell_probes():
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(
        np.tile(np.eye(6, 16), (100, 1)) + 0.03 * rng.normal(size=(600, 16))
    )
    centroids = fit_centroids(unit_vectors, 6)
    cell_ids, probe_mask = place(unit_vectors, centroids, margin=0.38)
    assert np.allclose(centroids, np.eye(6, 16), atol=0.02)
    assert cell_ids.tolist() == list(range(6)) * 100 and not probe_mask.any()


def test_close_vectors_in_different_cells_are_compared_exactly_once():
    unit_vectors = normalize_rows(np.random.default_rng(3).normal(size=(800, 5)))
    cell_ids, probe_mask = place(
        unit_vectors, fit_centroids(unit_vectors, 20), margin=0.38
    )
    is_candidate = probe_mask[:, cell_ids]
    is_close = np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2) <= 0.38
    cross_cell_pairs = is_close & (cell_ids[:, None] != cell_ids)
    assert (
        cross_cell_pairs.any()
        and (is_candidate | is_candidate.T)[cross_cell_pairs].all()
    )
    assert not (is_candidate & is_candidate.T).any()


@pytest.mark.parametrize(("cells", "block_rows"), [(None, 4_096), (25, 4_096), (4, 60)])
def test_edges_across_cells_and_blocks_are_counted_once(spark, cells, block_rows):
    rng = np.random.default_rng(2)
    scattered = rng.normal(size=(700, 6)) * rng.uniform(0.01, 100, size=(700, 1))
    clustered = np.ones(6) + 0.3 * rng.normal(size=(600, 6))
    vectors = rng.permutation(
        [*scattered, *clustered, *[scattered[0]] * 300, *[clustered[0]] * 50]
    )
    rows = [
        (i - 9, vector, int(i % 5 == 0)) for i, vector in enumerate(vectors.tolist())
    ]
    result_df = semantic_duplicate_groups(
        create_df(spark, VECTOR_SCHEMA, rows),
        label_column="label",
        cells=cells,
        block_rows=block_rows,
    )
    assert_rows_equal(result_df, reference_duplicate_groups(rows))


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    def make_unit_vector(cosine: float, sign: int) -> list[float]:
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    duplicates = [
        (1, [1e300, 0.0], 0),
        (1, None, 0),
        (2, make_unit_vector(0.9300001, 1), 0),
        (3, [1e-300, 0.0], 0),
    ]
    singletons = [
        (4, make_unit_vector(0.9299999, -1), 0),
        (5, [1.0, 0.0], 1),
        (6, [1.0, 0.0, 0.0], 0),
    ]
    singletons += [(7, [1.0, 0.0], None), (8, [1.0, 0.0], None)]
    singletons += [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 10)
    ]
    rows = [*duplicates, *duplicates, *singletons, (None, [1.0, 0.0], 0)]
    vectors_df = with_extra_columns(
        create_df(spark, VECTOR_SCHEMA, rows), "kept", "cell", "point"
    )
    assert_rows_equal(
        semantic_duplicate_groups(vectors_df, label_column="label"),
        [
            *((vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)),
            *((r[0], 0, r[0], True) for r in singletons),
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        semantic_duplicate_groups(create_df(spark, VECTOR_SCHEMA, [])).collect() == []
    )


def test_corpus_embedding_groups_match_brute_force(spark, corpus_dir):
    rows = [tuple(row.values()) for row in stored_rows(corpus_dir, "embeddings")]
    assert_rows_equal(
        near_duplicate_embeddings(spark, corpus_dir), reference_duplicate_groups(rows)
    )
