"""Query-aware LSH with collision counting, for one shard of vectors.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (2015). Each hash table holds the sorted projections of the vectors onto one random
direction. A query's bucket is a window around its own projection, sized by the current search
radius, and widening the windows acts as virtual rehashing. Exact distances are computed only for
candidates that reach the collision threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Narrower initial windows would cost more in iterations than they save in distance computations.
INITIAL_FRACTION = 0.1


@dataclass(frozen=True)
class LSHParams:
    """Settings for ``projections`` hash tables with a window half-width of ``reach`` radii.

    The radius grows by at most a factor of ``growth`` per iteration. A vector within the radius
    reaches the collision threshold with probability at least ``confidence``, regardless of the
    data, which gives a lower bound on the expected recall.
    """

    projections: int = 128
    reach: float = 1.4
    growth: float = 2.0
    confidence: float = 0.96
    seed: int = 0

    @property
    def collision_threshold(self) -> int:
        """The highest collision count that a vector at the radius reaches with ``confidence``."""
        n = self.projections
        p = math.erf(self.reach / math.sqrt(2))
        tail_probability = 0.0
        for k in range(n, 1, -1):
            tail_probability += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if tail_probability >= self.confidence:
                return k
        return 1


class CollisionIndex:
    """An approximate nearest neighbor index over sorted random projections."""

    def __init__(self, vectors: np.ndarray, params: LSHParams) -> None:
        self._vectors, self._hashing = vectors, params
        rng = np.random.default_rng(params.seed)
        self._lines = rng.standard_normal((params.projections, vectors.shape[1]))
        projected = self._lines @ vectors.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._rows = list(order.astype(np.min_scalar_type(len(vectors))))

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the query-to-vector distance matrix, with NaN for vectors that weren't verified.

        A search ends when ``k`` verified vectors are within its radius, or all have been verified.
        """
        centres = queries @ self._lines.T
        threshold = self._hashing.collision_threshold
        collisions = np.zeros((len(queries), len(self._vectors)), dtype=np.int16)
        distances = np.full(collisions.shape, np.nan)
        lows = self._positions(centres, "left")
        highs = lows.copy()
        radii = self._first_radii(centres, lows)
        active = np.arange(len(queries))
        while len(active):
            half_widths = self._hashing.reach * radii[active, None]
            new_lows = self._positions(centres[active] - half_widths, "left")
            new_highs = self._positions(centres[active] + half_widths, "right")
            needed_radii = np.empty(len(active))
            for i, query in enumerate(active):
                bounds = new_lows[i], lows[query], highs[query], new_highs[i]
                new_rows = self._between(*bounds)
                collisions[query] += np.bincount(new_rows, minlength=len(self._vectors))
                candidates = np.flatnonzero(collisions[query] >= threshold)
                self._verify(queries[query], candidates, distances[query])
                needed_radii[i] = self._radius_needed(distances[query, candidates], k)
            lows[active], highs[active] = new_lows, new_highs
            unfinished = needed_radii > radii[active]
            radii[active] = np.minimum(
                self._grown(radii[active], collisions[active]), needed_radii
            )
            active = active[unfinished]
        return distances

    def _positions(self, values: np.ndarray, side: str) -> np.ndarray:
        by_table = zip(self._sorted, values.T)
        return np.column_stack(
            [np.searchsorted(table, column, side) for table, column in by_table]
        )

    def _first_radii(self, centres: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return radii where a typical window holds ``INITIAL_FRACTION`` of rows, at any scale."""
        table_ids = np.arange(len(self._lines))
        max_index = len(self._vectors) - 1
        rows_per_side = math.ceil(INITIAL_FRACTION * len(self._vectors) / 2)
        lower = self._sorted[
            table_ids, np.clip(positions - rows_per_side, 0, max_index)
        ]
        upper = self._sorted[
            table_ids, np.clip(positions + rows_per_side, 0, max_index)
        ]
        gaps = np.median(
            np.minimum(np.abs(centres - lower), np.abs(upper - centres)), axis=1
        )
        # Identical vectors must collide despite floating-point error in their projections.
        tolerance = np.abs(centres).max(axis=1) * 1e-9 + np.finfo(np.float64).tiny
        return np.maximum(gaps / self._hashing.reach, tolerance)

    def _grown(self, radii: np.ndarray, collisions: np.ndarray) -> np.ndarray:
        """Return the next radii, slowing near the threshold so vectors don't all pass at once."""
        threshold_ratio = np.minimum(
            collisions.max(axis=1) / self._hashing.collision_threshold, 1
        )
        return radii * self._hashing.growth ** np.clip(
            1.6 - 1.5 * threshold_ratio, 0.2, 1
        )

    def _between(self, *bounds: np.ndarray) -> np.ndarray:
        """Return the rows added as each window widens from the inner to the outer two bounds."""
        parts = []
        for rows, new_low, low, high, new_high in zip(
            self._rows, *(b.tolist() for b in bounds)
        ):
            parts += rows[new_low:low], rows[high:new_high]
        return np.concatenate(parts)

    def _verify(
        self, query: np.ndarray, candidates: np.ndarray, distances: np.ndarray
    ) -> None:
        candidates = candidates[np.isnan(distances[candidates])]
        differences = self._vectors[candidates] - query
        distances[candidates] = np.sqrt(np.einsum("ij,ij->i", differences, differences))

    def _radius_needed(self, distances: np.ndarray, k: int) -> float:
        if len(distances) == len(self._vectors):
            return 0.0
        return np.partition(distances, k - 1)[k - 1] if len(distances) >= k else np.inf
