"""Vectorized word splitting and hashing for text chunks. Words are split on ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import counts_to_offsets, concat_ranges, splitmix64
from feedloom.llm.batches import to_binary_array, to_byte_buffer

# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


@dataclass(frozen=True)
class Words:
    """Word offsets into a byte buffer of concatenated texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at word index ``first[t]`` and at
    byte offset ``text_starts[t]``. Each text in ``data`` has a newline appended.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, text_starts = to_byte_buffer(terminated)
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            word_bytes = uint64_view[starts] << excess_bits
            return splitmix64(
                word_bytes + remaining_bytes.astype(np.uint64) * MULTIPLIER
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        block_hashes = hash_blocks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, counts_to_offsets(extra_blocks)[:-1]
        )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        words = to_binary_array(
            self.data[~is_space(self.data)], counts_to_offsets(self.ends - self.starts)
        )
        return words.cast(pa.binary())

    def excerpts(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.Array:
        """Return the bytes of each span from ``first_words[i]`` to ``last_words[i]``, inclusive."""
        data = self.data.tobytes()
        bounds = zip(self.starts[first_words].tolist(), self.ends[last_words].tolist())
        return pa.array([data[start:end] for start, end in bounds], pa.binary())


def factorize_words(chunks: Iterable[Words]) -> np.ndarray:
    """Dictionary-encode the words of all chunks, with one integer code per distinct word."""
    encoded = pa.chunked_array(
        map(Words.spellings, chunks), pa.binary()
    ).dictionary_encode()
    return pa.chunked_array(
        [chunk.indices for chunk in encoded.chunks], pa.int32()
    ).to_numpy()


def sequence_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position, zero-padding past the end."""
    padded = np.append(word_hashes, np.zeros(length, np.uint64))
    combined = word_hashes.copy()
    for offset in range(1, length):
        combined *= MULTIPLIER
        combined += padded[offset : offset + len(word_hashes)]
    return splitmix64(combined)
