from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.queries import repeated_passages
from feedloom.llm.repeats import partition_by_prefix, remove_repeats
from feedloom.llm.suffix_tree import duplicate_suffix_mask
from feedloom.llm.words import Words
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    generate_unique_words,
    create_docs_df,
    with_extra_columns,
    words_of,
)
from tests.support import assert_rows_equal, stored_rows


def reference_retained_words(texts: list[str | None], window: int) -> list[list[str]]:
    seen, retained = set(), []
    for words in map(words_of, texts):
        removed_indices: set[int] = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        retained.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return retained


def assert_matches_brute_force(
    spark, texts: list[str | None], window: int, **options: int
) -> None:
    actual = (
        remove_repeats(documents(spark, texts), window, **options)
        .toArrow()
        .sort_by("doc_id")
    )
    for row, text, retained in zip(
        actual.to_pylist(), texts, reference_retained_words(texts, window), strict=True
    ):
        assert words_of(row["text"]) == retained
        assert row["n_words"] == len(words_of(text)) == row["n_removed"] + len(retained)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 6))
def test_duplicate_suffix_mask_flags_exactly_the_previously_seen_ngrams(symbols, depth):
    leaves = np.arange(max(len(symbols) - depth + 1, 0))
    ngrams = [symbols[leaf : leaf + depth] for leaf in leaves]
    mask = duplicate_suffix_mask(np.array(symbols, dtype=np.int32), leaves, depth)
    assert mask.tolist() == [
        ngram in ngrams[:index] for index, ngram in enumerate(ngrams)
    ]


def test_frequent_prefixes_are_extended_until_subtrees_fit_partitions(spark):
    rng = random.Random(1)
    text = " ".join(
        rng.choices(
            ["the", *generate_unique_words(rng, 500)], [700, *[1] * 500], k=6_000
        )
    )
    partitioning = partition_by_prefix(
        documents(spark, [text]), 20, leaves_per_group=400
    )
    prefixes, _ = partitioning.prefixes(
        Words.of(pa.array([text])).hashes(), np.arange(5_981)
    )
    assert partitioning.lengths == (1, 2, 4, 8) and partitioning.groups == 15
    assert np.unique(prefixes, return_counts=True)[1].max() <= 200


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("window", [1, 7])
def test_removes_dense_repeats_across_many_small_partitions(spark, window):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("aAé", [5, 2, 1], k=rng.randrange(40))) for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, window, leaves_per_group=30)


def test_handles_frequent_passage_partial_matches_and_very_long_texts(spark):
    rng = random.Random(3)
    passage = generate_unique_words(rng, 60)
    long_doc = generate_unique_words(rng, 220_000)
    texts = [
        generate_unique_words(rng, 5)
        + passage[n % 7 :]
        + generate_unique_words(rng, n % 30)
        for n in range(300)
    ]
    texts += [passage[:19], passage[:20], [*passage[:19], "x", *passage[20:39]], []]
    texts += [long_doc + long_doc[-25:], ["again"] * 100_000, long_doc[150_000:195_021]]
    assert_matches_brute_force(spark, [*map(" ".join, texts), None], 20)


def test_reports_spans_and_handles_whitespace_edge_case_ids_and_extra_columns(spark):
    rows = [
        (-5, "a b c", "a b c", []),
        (2, " é\ta  b\nc d\n\ne a b c ", " é\td\n\ne ", [(1, 4), (6, 9)]),
        *[(3, "p q r p q r", "p q r ", [(3, 6)])] * 2,
        (3, "short", "short", []),
        (None, "a b c", "a b c", []),
        (4, None, None, []),
    ]
    docs = with_extra_columns(
        create_docs_df(spark, [row[:2] for row in rows]), "removed", "n_words"
    )
    result = remove_repeats(docs, window=3)
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed)))
        for row in result.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *expected) for doc_id, _, *expected in rows), key=str
    )
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize(
    "texts", [[], [None, "", " "], ["a b", "a b"], ["a b c d", "d c b a"]]
)
def test_handles_input_without_repeats(spark, texts):
    assert_matches_brute_force(spark, texts, 3)


def test_stored_document_deduplication_matches_brute_force(spark, corpus_dir):
    docs = sorted(stored_rows(corpus_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected = []
    for doc, retained in zip(
        docs, reference_retained_words([doc["text"] for doc in docs], 20)
    ):
        word_count = len(words_of(doc["text"]))
        digest = hashlib.sha256(" ".join(retained).encode())
        expected.append(
            (doc["doc_id"], word_count, word_count - len(retained), digest.hexdigest())
        )
    assert_rows_equal(repeated_passages(spark, corpus_dir), expected)
