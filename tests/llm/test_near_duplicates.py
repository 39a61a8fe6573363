from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm.lsh_forest import LSHForest, common_prefix_lengths
from feedloom.llm.minhash import HashedSets
from feedloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from feedloom.llm.queries import near_duplicate_documents
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    generate_unique_words,
    create_docs_df,
    reference_connected_components,
    with_extra_columns,
    words_of,
)
from tests.support import assert_rows_equal, stored_rows


def reference_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    def hash_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {hash(tuple(words[start : start + shingle_size])) for start in starts}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return 0 < 4 * max_size <= 5 * min_size and 9 * len(left & right) >= 4 * (
            min_size + max_size
        )

    shingles = {doc_id: hash_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def replace_random_words(rng: random.Random, words: list[str], num_edits: int) -> str:
    replacements = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            generate_unique_words(rng, num_edits),
        )
    )
    return " ".join(replacements.get(index, word) for index, word in enumerate(words))


def assert_matches_brute_force(
    spark, texts: list[str | None], shingle_size: int
) -> None:
    actual = near_duplicate_groups(documents(spark, texts), shingle_size)
    assert_rows_equal(
        actual, reference_duplicate_groups(dict(enumerate(texts)), shingle_size)
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    words = generate_unique_words(random.Random(1), 1_000)
    texts = pa.array([" ".join(words[:900]), " ".join(words[100:])])
    left, right = HashedSets.of(texts, 1).signatures(4_000)
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.03)


def test_dense_subtrees_split_into_deeper_regions():
    roots = np.array([1, 1, 2, 2, 2, 2, 2, 2, 3])
    paths = (
        np.array([0x1000, 0x2000, 0x1010, 0x1011, 0x2010, 0x2010, 0x2020, 0x2020, 0])
        << 48
    )
    prefix_lengths = common_prefix_lengths(roots, paths)
    assert prefix_lengths.tolist() == [-1, 0, -1, 1, 0, 8, 1, 8, -1]
    assert LSHForest(region_size=3).regions(prefix_lengths).tolist() == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
    ]


def test_handles_threshold_boundary_and_long_transitive_chain(spark):
    rng, texts = random.Random(2), []
    for num_shared in [80, 79] * 100:
        words = generate_unique_words(rng, 101)
        texts += [" ".join(words), " ".join(words[: num_shared + 1])]
    words = generate_unique_words(rng, 700)
    texts += [" ".join(words[start : start + 100]) for start in range(0, 600, 9)]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 2)


@pytest.mark.usefixtures("many_slices")
def test_handles_large_clusters_of_duplicates_variants_and_templated_texts(spark):
    rng = random.Random(3)
    original, near_duplicate_base, template = (
        generate_unique_words(rng, 120) for _ in range(3)
    )
    # These variants are near-duplicates of the original but rarely of each other.
    texts = [
        " ".join(original),
        *(replace_random_words(rng, original, 6) for _ in range(250)),
    ]
    texts += [replace_random_words(rng, near_duplicate_base, 1) for _ in range(250)] + [
        "the very same words"
    ] * 250
    templated_docs = [template + generate_unique_words(rng, 30) for _ in range(150)]
    texts += [
        *map(" ".join, templated_docs),
        *(replace_random_words(rng, words, 5) for words in templated_docs[:40]),
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 2)


def test_finds_all_sparse_matches_among_variants_without_original(spark):
    rng = random.Random(5)
    original = generate_unique_words(rng, 100)
    # Variants only match when their edit positions happen to overlap.
    assert_matches_brute_force(
        spark, [replace_random_words(rng, original, 4) for _ in range(700)], 2
    )


def test_matches_near_duplicates_separated_by_unrelated_documents_in_bucket(spark):
    words = generate_unique_words(random.Random(6), 20_000)
    # Sharing the word with the minimum hash puts all texts under the same root of a single tree.
    min_hash_word = words.pop(HashedSets.of(pa.array(words), 1).signatures(1).argmin())
    starts = [base + offset for base in range(0, 10_000, 100) for offset in (0, 5)]
    texts = [" ".join([min_hash_word, *words[start : start + 50]]) for start in starts]
    actual = near_duplicate_groups(
        documents(spark, texts), 1, forest=LSHForest(trees=1, min_depth=1)
    )
    assert_rows_equal(actual, reference_duplicate_groups(dict(enumerate(texts)), 1))


@pytest.mark.parametrize("size", [2, 5])
def test_handles_null_blank_short_and_very_long_texts(spark, size):
    rng = random.Random(4)
    long_doc = generate_unique_words(rng, 250_000)
    short_texts = [
        None,
        None,
        "",
        " \n",
        "a",
        "A",
        "a a",
        "a a a",
        "a b",
        "A\tB\n",
        "ab",
        "É x",
        "é x",
    ]
    same_prefix = " ".join(long_doc[:180_000] + generate_unique_words(rng, 70_000))
    assert_matches_brute_force(
        spark,
        [
            *short_texts,
            " ".join(long_doc),
            replace_random_words(rng, long_doc, 99),
            same_prefix,
        ],
        size,
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (5, "a b c"),
        (5, "x y"),
        (-3, "x y"),
        (9, None),
        (9, None),
    ]
    docs = with_extra_columns(
        create_docs_df(spark, [*rows, (None, "x y"), (None, "x y")]), "kept"
    )
    assert_rows_equal(
        near_duplicate_groups(docs, 2),
        [
            *[(None, 1, None, True), (1, 2, -3, False), (9, 0, 9, True)] * 2,
            *[(-3, 1, -3, True), (5, 1, -3, False), (5, 2, -3, False)],
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [(None, "x y"), (-3, "x y"), (9, None)]
    )
    assert_extra_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_stored_document_groups_match_brute_force(spark, corpus_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored_rows(corpus_dir, "documents")}
    assert_rows_equal(
        near_duplicate_documents(spark, corpus_dir),
        reference_duplicate_groups(texts, 2),
    )
