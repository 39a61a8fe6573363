"""Voronoi cells on the unit sphere, built with spherical k-means (Dhillon and Modha, 2001)."""

from __future__ import annotations

import numpy as np

from feedloom.llm.vectors import normalize_rows

ROWS_PER_BATCH = 512


def fit_centroids(sample: np.ndarray, k: int, max_iter: int = 15) -> np.ndarray:
    """Fit up to ``k`` unit centroids to unit vectors, initialized from the first ``k`` rows."""
    centroids, prev_labels = sample[:k], None
    for _ in range(max_iter):
        batches = np.split(sample, range(ROWS_PER_BATCH, len(sample), ROWS_PER_BATCH))
        labels = np.concatenate(
            [np.argmax(batch @ centroids.T, axis=1) for batch in batches]
        )
        if np.array_equal(labels, prev_labels):
            break
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, sample)
        if not sums.any():
            break
        centroids, prev_labels = normalize_rows(sums[sums.any(axis=1)]), labels
    return centroids


def place(
    unit_vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's nearest cell and a mask of its neighboring cells.

    The mask marks higher-indexed cells whose boundary with the nearest cell is within ``margin``
    of the vector. If vectors and centroids differ in dimension, only the leading components are
    used. Truncation can only reduce distances between vectors, so the margin still holds.
    """
    common_dim = min(unit_vectors.shape[1], centroids.shape[1])
    cosines = unit_vectors[:, :common_dim] @ centroids[:, :common_dim].T
    nearest_cell = np.argmax(cosines, axis=1)
    cosine_gap = cosines.max(axis=1, keepdims=True) - cosines
    centroid_dist = np.sqrt(
        np.maximum(2 - 2 * centroids[nearest_cell] @ centroids.T, 0)
    )
    # The distance to the boundary is cosine_gap / centroid_dist. The epsilon covers rounding error.
    is_near_boundary = cosine_gap <= margin * centroid_dist + 1e-7
    return nearest_cell, is_near_boundary & (
        np.arange(len(centroids)) > nearest_cell[:, None]
    )
