r"""Pre-tokenize texts into pieces for byte-level BPE. Merges never cross piece boundaries.

The pieces are the matches of this pattern, computed with vectorized operations on a chunk of bytes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from feedloom.llm.arrays import concat_ranges

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# All letters, numbers and whitespace characters are in the first four Unicode planes.
CLASSIFIED_CODE_POINTS = 0x40000


def character_classes() -> np.ndarray:
    """Return the class of each code point, using the tokenizers library's Unicode version."""
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, CLASSIFIED_CODE_POINTS)])
    )
    classes = np.full(CLASSIFIED_CODE_POINTS, OTHER, dtype=np.uint8)
    for char_class, complement in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        classes[
            _code_points(Replace(Regex(complement), "").normalize_str(characters))
        ] = char_class
    return classes


def piece_offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    classes: np.ndarray,
    special_tokens: Iterable[bytes],
) -> np.ndarray:
    """Return each piece's start offset in concatenated UTF-8 texts, plus the final end offset.

    A special token forms its own piece and terminates the preceding text.
    """
    special_starts, special_ends = _find_token_spans(
        special_tokens, data.tobytes(), text_offsets
    )
    is_boundary = np.zeros(len(data) + 3, dtype=bool)
    is_boundary[np.concatenate([text_offsets, special_starts, special_ends])] = True
    byte_classes = _byte_classes(data, classes)
    is_split = is_boundary.copy()
    is_split[1 : len(data)] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word; an ASCII space attaches to the word.
    is_space = byte_classes == SPACE
    last_space = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(data)]
    )
    is_split[last_space + 1] = data[last_space] != 0x20
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_split[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[: len(data)])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_split[matches + 1], is_split[matches + len(contraction)] = False, True

    is_split[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    return np.flatnonzero(is_split)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_classes = classes[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    char_classes = classes.take(
        _code_points(data[non_ascii].tobytes().decode()), mode="clip"
    )
    byte_classes[non_ascii] = char_classes[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return byte_classes


def _find_token_spans(
    tokens: Iterable[bytes], data: bytes, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of leftmost-longest token matches within each text."""
    present = sorted(
        (token for token in tokens if token in data), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present)))
    text_bounds = pairwise(text_offsets.tolist()) if present else ()
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(data, *bounds)
    ]
    return np.array(spans, dtype=np.int64).reshape(-1, 2).T
