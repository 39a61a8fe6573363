"""K-means clustering from a given initial assignment.

MLlib picks its own initial centroids and may leave a cluster empty. Starting from a known
assignment makes the result reproducible and never worse than that assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.01,
) -> Column:
    """Run k-means from ``initial_assignment`` (0 to ``k`` - 1) and return the final assignment.

    Converges when the fraction of points closer to another centroid than to their own is at most
    ``tolerance``. No cluster stays empty if there are enough distinct points. Each iteration is one
    aggregation that yields up to ``k`` squared rows, so ``points`` should be materialized.
    """
    assignment = initial_assignment
    counts, sums = _compute_cluster_stats(points, features, assignment, assignment, k)
    while counts.any():
        sizes = counts.sum(axis=0)
        centroids = {
            int(label): sums[label] / sizes[label] for label in np.flatnonzero(sizes)
        }
        reseeded = len(centroids) < k and _reseed_empty_cluster(
            points, features, centroids, k
        )
        nearest = _nearest_centroid(features, centroids)["no"]
        counts, sums = _compute_cluster_stats(points, features, assignment, nearest, k)
        num_reassigned = counts.sum() - np.trace(counts)
        if not reseeded and num_reassigned <= tolerance * counts.sum():
            break
        assignment = nearest
    return assignment


def _nearest_centroid(
    features: Sequence[str], centroids: dict[int, np.ndarray]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its label, ``no``."""
    candidates = []
    for label, centroid in centroids.items():
        squares = (
            f"pow(`{name}` - {x!r}D, 2)" for name, x in zip(features, centroid.tolist())
        )
        candidates.append(f"struct({' + '.join(squares)} AS distance, {label} AS no)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _compute_cluster_stats(
    points: DataFrame, features: Sequence[str], old: Column, new: Column, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point counts per (old, new) cluster pair and the feature sums per new cluster."""
    grouped = points.select(old.alias("_old"), new.alias("_new"), *features).groupBy(
        "_old", "_new"
    )
    counts = np.zeros((k, k), np.int64)
    sums = np.zeros((k, len(features)))
    transitions = grouped.agg(F.count("*"), *map(F.sum, features))
    for old_label, new_label, count, *feature_sums in transitions.collect():
        counts[old_label, new_label] = count
        sums[new_label] += feature_sums
    return counts, sums


def _reseed_empty_cluster(
    points: DataFrame, features: Sequence[str], centroids: dict[int, np.ndarray], k: int
) -> bool:
    """Reseed an empty cluster at the point farthest from its centroid in any splittable cluster."""
    nearest = _nearest_centroid(features, centroids).alias("nearest")
    assigned = points.select(nearest, F.array(*features).alias("point"))
    farthest = (
        assigned.groupBy("nearest.no")
        .agg(
            F.expr("max(struct(nearest.distance, point)) AS worst"),
            F.expr("min(point) != max(point) AS can_be_split"),
        )
        .filter("can_be_split")
        .agg(F.max("worst"))
        .first()[0]
    )
    if farthest is None:
        return False
    centroids[min(set(range(k)) - set(centroids))] = np.array(farthest.point)
    return True
