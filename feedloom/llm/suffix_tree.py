"""Subtree construction and prefix partitioning for a word-level suffix tree.

The tree is truncated at the minimum duplicate length. No duplicates are missed: every deeper
internal node has an ancestor at exactly that depth, and its leaves are a subset of the ancestor's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from feedloom.llm.words import sequence_hashes


def duplicate_suffix_mask(
    symbols: np.ndarray, suffix_starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``depth`` symbols match an earlier suffix.

    ``suffix_starts`` holds each suffix's offset in ``symbols``, earliest first. The tree is built
    level by level from the root, as in Giegerich, Kurtz and Stoye's top-down construction. Each
    node is identified by its earliest leaf. Leaves with the same next symbol as that leaf stay on
    its edge; the others branch into one new child per symbol.
    """
    node_ids = np.zeros(len(suffix_starts), dtype=np.int64)
    candidates = np.arange(1, len(suffix_starts))
    for level in range(depth):
        shifted_symbols = symbols[level:]
        next_symbol = shifted_symbols[suffix_starts[candidates]]
        is_mismatch = (
            next_symbol != shifted_symbols[suffix_starts[node_ids[candidates]]]
        )
        if is_mismatch.any():
            branching_leaves = candidates[is_mismatch]
            edge_keys = node_ids[branching_leaves] << 32 | next_symbol[is_mismatch]
            _, first_idx, child_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            node_ids[branching_leaves] = branching_leaves[first_idx][child_idx]
            candidates = candidates[node_ids[candidates] != candidates]
    return node_ids != np.arange(len(suffix_starts))


@dataclass(frozen=True)
class PrefixPartitioning:
    """Partitions suffixes into ``groups`` by prefix, extending frequent prefixes to limit skew.

    A suffix's prefix is its first ``lengths[0]`` words. If that prefix is a hot key listed in
    ``crowded[0]``, it is extended to ``lengths[1]`` words, and so on. Prefixes are identified by
    hash, which is safe because a collision only puts two subtrees in the same group.
    """

    lengths: tuple[int, ...] = (1,)
    crowded: tuple[np.ndarray, ...] = ()
    groups: int = 1

    def extended(self, hot_prefixes: np.ndarray, length: int) -> PrefixPartitioning:
        """Return a copy that extends the given longest-level prefixes to ``length`` words."""
        return PrefixPartitioning(
            (*self.lengths, length), (*self.crowded, np.sort(hot_prefixes)), self.groups
        )

    def prefixes(
        self, word_hashes: np.ndarray, suffix_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash and the indices of those with maximum prefix length."""
        prefixes = sequence_hashes(word_hashes, self.lengths[0]).view(np.int64)[
            suffix_starts
        ]
        longest_idx = np.arange(len(suffix_starts))
        for hot_prefixes, length in zip(self.crowded, self.lengths[1:]):
            lookup_idx = np.searchsorted(hot_prefixes, prefixes[longest_idx]) % len(
                hot_prefixes
            )
            longest_idx = longest_idx[hot_prefixes[lookup_idx] == prefixes[longest_idx]]
            prefixes[longest_idx] = sequence_hashes(word_hashes, length).view(np.int64)[
                suffix_starts[longest_idx]
            ]
        return prefixes, longest_idx
