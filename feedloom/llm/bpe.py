"""Exact byte-pair encoding of a pre-tokenized piece, by dynamic programming over its prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*: encoding
the pair's bytes in isolation yields the same two tokens. Each prefix of a piece therefore has a
unique last token: the only token ending there that is compatible with the last token of the
preceding prefix. An Aho-Corasick automaton lists the tokens that are suffixes of each prefix, and
the encoding is recovered by backtracking from the end. Runtime is linear in the piece length.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

PAIR_CACHE_SIZE = 400_000

# Larger than any token id, and odd so that both tokens affect the low bits of the hash.
PAIR_FACTOR = 10_368_889


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merges as (left, right, merged) in rank order, and special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _unsupported_settings(spec):
            raise ValueError(
                f"{path} is not plain byte-level BPE: {', '.join(unsupported)}"
            )
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
        ids = spec["model"]["vocab"]
        special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        bytes_by_id = {
            ids[text]: text.translate(byte_decoder).encode("latin-1") for text in ids
        }
        bytes_by_id |= {token_id: text for text, token_id in special.items()}
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        return cls(
            tokens=[
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            merges=[
                (ids[left], ids[right], ids[left + right]) for left, right in pairs
            ],
            special=special,
        )


@dataclass(frozen=True)
class PieceEncoder:
    """A BPE encoder whose lookup tables are plain containers, bounded by the vocabulary size.

    Pairs are keyed by ``left * PAIR_FACTOR + right``, and transitions by ``state << 8 | byte``.
    """

    lengths: list[int]
    ranks: dict[int, int] = field(default_factory=dict)
    origins: dict[int, tuple[int, int, int]] = field(default_factory=dict)
    moves: dict[int, int] = field(default_factory=dict)
    fallbacks: list[int] = field(default_factory=lambda: [0])
    suffix_tokens: list[tuple[int, ...]] = field(default_factory=lambda: [()])
    verdicts: dict[int, bool] = field(default_factory=dict)

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> PieceEncoder:
        encoder = cls([len(token) for token in vocabulary.tokens])
        encoder._learn_origins(vocabulary)
        encoder._build_automaton(
            {vocabulary.tokens[token]: token for token in encoder.origins}
        )
        return encoder

    def last_tokens(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """For each piece, yield the last token in the encoding of each of its prefixes.

        Results for the prefix shared with the previous piece are reused, so sorted input is
        faster.
        """
        transitions = self.moves
        failure_links = self.fallbacks
        suffix_tokens = self.suffix_tokens
        lengths, cache = self.lengths, self.verdicts
        prev, last, states = b"", [], [0]
        for piece in pieces:
            lcp = 0
            for byte, prev_byte in zip(piece, prev):
                if byte != prev_byte:
                    break
                lcp += 1
            prev, last, states, state = (
                piece,
                last[:lcp],
                states[: lcp + 1],
                states[lcp],
            )
            for end, byte in enumerate(piece[lcp:], lcp):
                while (next_state := transitions.get(state << 8 | byte)) is None:
                    state = failure_links[state]
                states.append(state := next_state)
                for token in suffix_tokens[state]:
                    prev_end = end - lengths[token]
                    # One candidate must be compatible, and the single-byte token is tried last.
                    if prev_end < 0 or prev_end == end - 1:
                        break
                    is_compatible = cache.get(
                        pair_key := last[prev_end] * PAIR_FACTOR + token
                    )
                    if is_compatible is None:
                        if len(cache) >= PAIR_CACHE_SIZE:
                            cache.clear()
                        is_compatible = cache[pair_key] = self.are_compatible(
                            last[prev_end], token
                        )
                    if is_compatible:
                        break
                last.append(token)
            yield last

    def encode(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each piece, backtracking from the end by each token's length."""
        for last in self.last_tokens(pieces):
            ids, end = [], len(last)
            while end:
                ids.append(token := last[end - 1])
                end -= self.lengths[token]
            yield ids[::-1]

    def are_compatible(self, left: int, right: int, rank_limit: int = 2**62) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        Undoes the merges that produced them in reverse order, checking each pair at the boundary.
        """
        ranks, origins = self.ranks, self.origins
        while ranks.get(left * PAIR_FACTOR + right, rank_limit) >= rank_limit:
            left_rank, _, left_tail = origins[left]
            right_rank, right_head, _ = origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _learn_origins(self, vocabulary: Vocabulary) -> None:
        """Record (rank, left, right) for every reachable token. Single bytes have rank -1."""
        for token, length in enumerate(self.lengths):
            if length == 1:
                self.origins[token] = (-1, token, token)
        if len({vocabulary.tokens[token] for token in self.origins}) < 256:
            raise ValueError("the vocabulary needs a token for every byte")
        seen_tokens = set(self.origins)
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    f"merge {rank} comes before the merges that make its parts"
                )
            seen_tokens.add(merged)
            if (
                left in self.origins
                and right in self.origins
                and self.are_compatible(left, right)
            ):
                self.ranks[left * PAIR_FACTOR + right] = rank
                self.origins[merged] = (rank, left, right)

    def _build_automaton(self, tokens: dict[bytes, int]) -> None:
        """Build the token trie, with a failure link from each state to its longest suffix state."""
        children: list[list[tuple[int, int]]] = [[]]
        for token_bytes, token in tokens.items():
            state = 0
            for byte in token_bytes:
                if (state << 8 | byte) not in self.moves:
                    self.moves[state << 8 | byte] = len(children)
                    children[state].append((byte, len(children)))
                    children.append([])
                    self.fallbacks.append(0)
                    self.suffix_tokens.append(())
                state = self.moves[state << 8 | byte]
            self.suffix_tokens[state] = (token,)
        queue = deque(child for _, child in children[0])
        while queue:
            state = queue.popleft()
            for byte, child in children[state]:
                failure_state = self.fallbacks[state]
                while (failure_state << 8 | byte) not in self.moves:
                    failure_state = self.fallbacks[failure_state]
                self.fallbacks[child] = self.moves[failure_state << 8 | byte]
                self.suffix_tokens[child] += self.suffix_tokens[self.fallbacks[child]]
                queue.append(child)


def _unsupported_settings(spec: dict) -> list[str]:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "model": model.get("type") != "BPE"
        or any(model.get(name) for name in model_options),
        "normalizer": spec.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added_tokens": any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        ),
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]
