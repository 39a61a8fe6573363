"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree reads the signature from a different offset and is stored as a sorted list of leaves, so
leaves with a long common prefix are adjacent. A leaf's label has two parts: ``root`` hashes the
minimum prefix that candidates must share, and the eight bytes of ``path`` hash progressively
longer prefixes, with the deepest level covering the full signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from feedloom.llm.arrays import run_start_mask, splitmix64

LEVELS = 8
SKETCH_BITS = 128


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest defined by its tree count, minimum shared prefix length and region size limit.

    Sets with similarity s share a root with probability ``1 - (1 - s^min_depth)^trees``. With the
    defaults, the false negative rate is 3 in a million at 0.8 and below 1 in 10^12 at 0.9.
    """

    trees: int = 32
    min_depth: int = 5
    region_size: int = 16

    @classmethod
    def for_threshold(
        cls, threshold: float, trees: int = 32, max_miss_rate: float = 1e-5
    ) -> LSHForest:
        """Return the deepest forest missing at most ``max_miss_rate`` of pairs at the threshold."""
        depths = [
            depth
            for depth in range(1, 9)
            if (1 - threshold**depth) ** trees <= max_miss_rate
        ]
        return cls(trees, max(depths, default=1))

    @property
    def signature_length(self) -> int:
        return max(self.trees * self.min_depth, SKETCH_BITS)

    def labels(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the root and path of each signature in each tree."""
        hashes = _hash_with_position(signatures)
        sums = np.cumsum(
            np.column_stack([np.zeros_like(hashes[:, 0]), hashes, hashes]), axis=1
        )
        starts = np.arange(self.trees) * self.min_depth

        def hash_prefix(depth: int) -> np.ndarray:
            return splitmix64(
                sums[:, starts + depth] - sums[:, starts] + starts.astype(np.uint64)
            )

        depths = [self.min_depth + 2**level for level in range(LEVELS - 1)]
        paths = np.zeros((len(signatures), self.trees), dtype=np.uint64)
        for depth in [*depths, self.signature_length]:
            paths = paths << np.uint64(8) | hash_prefix(depth) >> np.uint64(56)
        return hash_prefix(self.min_depth).view(np.int64), paths.view(np.int64)

    def candidates(
        self, roots: np.ndarray, paths: np.ndarray, sketches: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate index pairs, a bounded number per leaf, from leaves sorted by label.

        Leaves must be sorted by root, then path. Each is paired with the others in its region, its
        two neighbours under the same root and, if the root exceeds ``region_size``, the root's most
        central leaf. The last rule catches variants that are more similar to a common original
        than to each other.
        """
        prefix_lengths = common_prefix_lengths(roots, paths)
        region_ids = self.regions(prefix_lengths)
        adjacent_idx = np.flatnonzero(prefix_lengths >= 0)
        yield adjacent_idx - 1, adjacent_idx
        for offset in range(2, self.region_size):
            left_idx = np.flatnonzero(region_ids[offset:] == region_ids[:-offset])
            yield left_idx, left_idx + offset
        oversized_idx = np.flatnonzero(self.is_crowded(roots))
        yield oversized_idx, oversized_idx[
            _find_group_centres(roots[oversized_idx], sketches[oversized_idx])
        ]

    def is_crowded(self, roots: np.ndarray) -> np.ndarray:
        """Flag leaves whose root has more than ``region_size`` leaves. Expects sorted input."""
        root_ids = np.cumsum(run_start_mask(roots))
        return np.bincount(root_ids)[root_ids] > self.region_size

    def regions(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the id of each leaf's region: its shallowest node within ``region_size`` leaves.

        A region exceeds this limit only if its leaves have identical signatures.
        """
        is_start = prefix_lengths < 0
        for level in range(1, LEVELS + 1):
            node_ids = np.cumsum(is_start)
            is_start = is_start | (
                np.bincount(node_ids)[node_ids] > self.region_size
            ) & (prefix_lengths < level)
        return np.cumsum(is_start)


def common_prefix_lengths(roots: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return how many levels each leaf shares with the previous one, or -1 if the roots differ."""
    diff_bits = (paths ^ np.roll(paths, 1)).view(np.uint64)
    prefix_lengths = sum(
        diff_bits >> np.uint64(8 * level) == 0 for level in range(LEVELS)
    )
    return np.where(run_start_mask(roots), -1, prefix_lengths)


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack one bit of each of the first 128 values into two longs, small enough for every leaf."""
    bits = (_hash_with_position(signatures[:, :SKETCH_BITS]) & np.uint64(1)).astype(
        np.uint8
    )
    return np.packbits(bits, axis=1).view(np.int64)


def sketch_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between sketches."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1, dtype=np.int32)


def distance_limit(threshold: float) -> float:
    """Return a Hamming distance that fewer than one in a million pairs at the threshold exceed."""
    p_diff = (1 - threshold) / 2
    return SKETCH_BITS * p_diff + 5 * math.sqrt(SKETCH_BITS * p_diff * (1 - p_diff)) + 3


def _hash_with_position(signatures: np.ndarray) -> np.ndarray:
    positions = np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)
    return splitmix64(signatures + positions)


def _find_group_centres(group_keys: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """For each row, return the index of the group member closest to the bitwise majority sketch."""
    is_start = run_start_mask(group_keys)
    starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    half_sizes = np.bincount(group_ids)[:, None] / 2
    majority = np.zeros((len(starts), 2), dtype=np.int64)
    for bit in range(64):
        majority |= (np.add.reduceat(sketches >> bit & 1, starts) > half_sizes).astype(
            np.int64
        ) << bit
    return np.lexsort((sketch_distance(sketches, majority[group_ids]), group_ids))[
        starts
    ][group_ids]
