"""Small NumPy building blocks for the work inside tasks."""

from __future__ import annotations

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    heads = np.ones(len(columns[0]), dtype=bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def in_multi_row_run(heads: np.ndarray) -> np.ndarray:
    """Whether each row's run, as marked by ``run_heads``, has more rows than this one."""
    shared = ~heads
    shared[:-1] |= ~heads[1:]
    return shared


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    repeated = np.empty(len(values), dtype=bool)
    repeated[order] = in_multi_row_run(run_start_mask(values[order]))
    return repeated


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Given the least node that each node reaches, return the same after adding edges a to b."""
    roots = roots.copy()
    while True:
        a, b = roots[a], roots[b]
        apart = a != b
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := roots[roots], roots):
            roots = further
