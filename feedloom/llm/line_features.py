"""Line-level surface features for the quality model. No vocabulary is required."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedloom.llm.arrays import is_repeated, run_start_mask, splitmix64
from feedloom.llm.words import Words, sequence_hashes

# Byte classes. A non-ASCII character is counted once, by its leading byte.
UNCOUNTED, LOWER, UPPER, BEYOND_ASCII, DIGIT, PUNCTUATION, SYMBOL = range(7)
CLASS_MEMBERS = {
    UNCOUNTED: string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    LOWER: string.ascii_lowercase.encode(),
    UPPER: string.ascii_uppercase.encode(),
    BEYOND_ASCII: bytes(range(0xC0, 0x100)),
    DIGIT: string.digits.encode(),
    PUNCTUATION: b".,;:?'\"()-",
}

MEASURES = (
    "lower_case",
    "upper_case",
    "beyond_ascii",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "very_long_words",
    "words_without_letter_start",
    "words_ending_in_symbol",
    "words_like_the_one_before",
    "words_in_repeated_phrases",
    "word_length",
    "line_length",
    "starts_upper_case",
    "ends_sentence",
)

# Knots for the piecewise-linear expansion of each of a line's own measures.
FEATURE_KNOTS = (0.0, 0.1, 0.3, 0.6)

LINES_PER_BLOCK = 20_000


@dataclass(frozen=True)
class LineMeasures:
    """The ``MEASURES`` (each in [0, 1]) and visible character count of every non-blank line.

    The lines of text ``t`` span ``offsets[t]`` to ``offsets[t + 1]``.
    """

    measures: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def measure_lines(texts: pa.Array) -> LineMeasures:
    """Compute the measures of every non-blank line in an array of complete texts."""
    words = Words.of(texts)
    if not len(words.starts):
        return LineMeasures(np.zeros((0, len(MEASURES))), np.zeros(0), words.first)
    newlines = np.flatnonzero(words.data == 0x0A)
    bounds = np.unique(np.append(0, np.searchsorted(words.starts, newlines)))
    first_word, n_words = bounds[:-1], np.diff(bounds)

    classes = _build_class_table()[words.data]
    class_counts = [
        np.add.reduceat(classes == byte_class, words.starts[first_word], dtype=np.int32)
        for byte_class in (LOWER, UPPER, BEYOND_ASCII, DIGIT, PUNCTUATION, SYMBOL)
    ]
    lengths = np.maximum(np.sum(class_counts, axis=0), 1)
    word_feature_counts = [
        np.add.reduceat(mask, first_word, dtype=np.int32)
        for mask in _word_features(words, classes)
    ]
    measures = [
        *(count / lengths for count in class_counts),
        *(count / n_words for count in word_feature_counts),
        np.minimum(lengths / n_words / 16, 1),
        np.minimum(np.log2(n_words) / 8, 1),
        classes[words.starts[first_word]] == UPPER,
        np.isin(words.data[words.ends[bounds[1:] - 1] - 1], list(b'.?"')),
    ]
    return LineMeasures(
        np.column_stack(measures), lengths, np.searchsorted(first_word, words.first)
    )


def chain_features(measures: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield blocks of per-line features: an intercept, the line's measures, and its neighbours'.

    The first and last lines of a chain use their own measures for the missing neighbour.
    """
    line_idx = np.arange(len(measures))
    chain_lengths = np.diff(offsets)
    prev_idx = np.maximum(line_idx - 1, np.repeat(offsets[:-1], chain_lengths))
    next_idx = np.minimum(line_idx + 1, np.repeat(offsets[1:] - 1, chain_lengths))
    for block in np.array_split(line_idx, len(line_idx) // LINES_PER_BLOCK + 1):
        hinge_features = (
            np.maximum(measures[block] - knot, 0) for knot in FEATURE_KNOTS
        )
        neighbours = measures[prev_idx[block]], measures[next_idx[block]]
        yield np.column_stack([np.ones(len(block)), *hinge_features, *neighbours])


def _build_class_table() -> np.ndarray:
    table = np.full(256, SYMBOL, dtype=np.uint8)
    for byte_class, members in CLASS_MEMBERS.items():
        table[list(members)] = byte_class
    return table


def _word_features(words: Words, classes: np.ndarray) -> list[np.ndarray]:
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
    starts_with_letter = classes[words.starts] <= BEYOND_ASCII
    trigram_hashes = sequence_hashes(hashes, 3) + splitmix64(text_ids.astype(np.uint64))
    is_full_trigram = np.arange(len(text_ids)) + 3 <= words.first[text_ids + 1]
    starts_repeated_trigram = np.zeros(len(text_ids), dtype=bool)
    starts_repeated_trigram[is_full_trigram] = is_repeated(
        trigram_hashes[is_full_trigram]
    )
    return [
        starts_with_letter & (word_lengths <= 3),
        word_lengths >= 20,
        ~starts_with_letter,
        classes[words.ends - 1] == SYMBOL,
        ~run_start_mask(hashes, text_ids),
        starts_repeated_trigram,
    ]
