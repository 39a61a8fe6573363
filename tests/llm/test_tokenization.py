from __future__ import annotations

import hashlib
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from feedloom.llm.bpe import PieceEncoder, Vocabulary
from feedloom.llm.queries import VOCABULARY_FILE, standard_vocabulary, token_digests
from feedloom.llm.tokenization import decode, encode, encode_and_decode
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    create_docs_df,
    with_extra_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows, stored_rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return standard_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def reference_bpe_encode(piece: bytes, merges: list[tuple[int, int, int]]) -> list[int]:
    merge_by_pair = {
        (a, b): (rank, merged_id) for rank, (a, b, merged_id) in enumerate(merges)
    }
    ids = list(piece)
    while candidates := [
        (*merge_by_pair[p], i)
        for i, p in enumerate(pairwise(ids))
        if p in merge_by_pair
    ]:
        _, merged_id, position = min(candidates)
        ids[position : position + 2] = [merged_id]
    return ids


@pytest.mark.parametrize("seed", range(25))
def test_last_token_of_each_prefix_matches_reference_bpe_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([*b"ab", *range(256, len(tokens))], k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    encoder = PieceEncoder.of(Vocabulary(tokens, merges, {}))
    pieces = sorted(
        b"".join(rng.choices([b"a", b"b", *tokens[256:]], k=5))[:40] for _ in range(20)
    )
    for piece, last_tokens, ids in zip(
        pieces, encoder.last_tokens(pieces), encoder.encode(pieces)
    ):
        encoded_prefixes = [
            reference_bpe_encode(piece[:end], merges)
            for end in range(1, len(piece) + 1)
        ]
        assert last_tokens == [prefix_ids[-1] for prefix_ids in encoded_prefixes]
        assert ids == encoded_prefixes[-1]


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, library
):
    rng = random.Random(4)
    parts = [*"  \n\t\r\x0b\x1c\x85  　'.-!1٣½é漢😀\x00́\U00010940\U00016ea0"]
    parts += [
        "'s",
        "'ll",
        "'S",
        "the",
        " The",
        "ing",
        "<|endoftext|>",
        "<|endoftext",
        "  ",
        "\r\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4_000)]
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts += ["".join(map(chr, rng.choices(code_points, k=300))) for _ in range(60)]
    texts += [
        None,
        "",
        "a" * 300_000,
        " " * 20_000 + "x",
        "=-" * 30_000,
        "word " * 1_000_000,
    ]
    result_df = decode(encode(documents(spark, texts), vocabulary), vocabulary)
    actual = result_df.toArrow().sort_by("doc_id").to_pydict()
    expected_texts = [text or "" for text in texts]
    expected_ids = [
        encoding.ids
        for encoding in library.encode_batch(expected_texts, add_special_tokens=False)
    ]
    assert [
        t
        for t, actual_ids, ids in zip(expected_texts, actual["token_ids"], expected_ids)
        if actual_ids != ids
    ] == []
    assert actual["decoded"] == expected_texts


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(5)
    id_pool = [*range(300), *range(50_250, 50_260)]
    sequences = [rng.choices(id_pool, k=rng.randrange(12)) for _ in range(500)]
    invalid_rows = [(500, None), (501, [None, -1, 64])]
    tokens_df = create_df(
        spark, "n long, token_ids array<int>", [*enumerate(sequences), *invalid_rows]
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        "a",
    ]
    assert collect_sorted_rows(
        decode(tokens_df, vocabulary).select("n", "decoded")
    ) == list(enumerate(expected))


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark, vocabulary):
    docs_df = with_extra_columns(
        create_docs_df(spark, [(None, "hi")] * 2), "token_ids", "decoded"
    )
    result_df = decode(encode(docs_df, vocabulary, packed=True), vocabulary)
    assert_rows_equal(
        result_df.select("token_ids", "decoded"), [(struct.pack("<I", 5303), "hi")] * 2
    )
    assert_extra_columns_preserved(result_df)
    assert (
        encode_and_decode(docs_df, vocabulary, packed=True).collect()
        == result_df.collect()
    )
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not plain byte-level"):
        Vocabulary.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_token_digests_match_reference_tokenizer(spark, corpus_dir, library):
    def build_expected_row(doc: dict) -> tuple:
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    expected = map(build_expected_row, stored_rows(corpus_dir, "documents"))
    assert_rows_equal(token_digests(spark, corpus_dir), expected)
