"""Word shingles and their MinHash signatures.

A text's shingle set contains its distinct word n-grams of length ``shingle_size``, after ASCII
lowercasing. A shorter text forms a single shingle, and a text with no words has an empty set.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from feedloom.llm.words import Words, sequence_hashes


def build_shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the exact (unhashed) shingle set of a single text."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


@dataclass(frozen=True)
class HashedSets:
    """Shingle sets of many texts as sorted 64-bit hashes. Set ``t`` starts at ``offsets[t]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> HashedSets:
        words = Words.of(pc.ascii_lower(texts))
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        starts = words.first + shingle_size * np.arange(len(words.first))
        padded = np.zeros(starts[-1], dtype=np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(
            words.counts - shingle_size + 1, np.minimum(words.counts, 1)
        )
        hashes = sequence_hashes(padded, shingle_size)[
            concat_ranges(starts[:-1], counts)
        ]
        offsets = counts_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = run_start_mask(hashes)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence], counts_to_offsets(is_first_occurrence)[offsets]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        sets = (
            self.hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )
        return [blake2b(members, digest_size=16).digest() for members in sets]

    def signatures(self, num_perm: int) -> np.ndarray:
        """Return MinHash signatures over ``num_perm`` permutations, with zeros for empty sets."""
        # Multiplying by an odd number permutes the odd 32-bit values.
        odd_hashes = self.hashes.astype(np.uint32) | np.uint32(1)
        factors = (
            splitmix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        non_empty_idx = np.flatnonzero(self.sizes)
        min_hashes = np.zeros((len(self.sizes), num_perm), dtype=np.uint32)
        permuted = np.empty_like(odd_hashes)
        starts = self.offsets[non_empty_idx]
        for position, factor in enumerate(factors):
            np.multiply(odd_hashes, factor, out=permuted)
            min_hashes[non_empty_idx, position] = np.minimum.reduceat(permuted, starts)
        return min_hashes
