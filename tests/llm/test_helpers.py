from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.llm.__main__ import main
from feedloom.llm.arrays import union_components
from feedloom.llm.batches import packed, text_slices, unpack_records
from feedloom.llm.columns import prefix_scan
from feedloom.llm.groups import linked_groups
from feedloom.llm.words import Words, factorize_words
from tests.llm.support import reference_connected_components, words_of
from tests.support import create_df, collect_sorted_rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\x00é 😀", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_hashes_and_codes_match_reference_split(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    indices = np.arange(len(expected))
    assert [
        word.decode() for word in words.excerpts(indices, indices).to_pylist()
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    for codes in (words.hashes().tolist(), factorize_words([words]).tolist()):
        assert len(set(zip(codes, expected))) == len(set(codes)) == len(set(expected))


def test_text_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "dddddddd"])
    assert [texts[row_slice].to_pylist() for row_slice in text_slices(texts, 8)] == [
        ["aaaa", None, "b" * 50],
        ["", "cc"],
        ["dddddddd"],
    ]
    assert list(text_slices(texts[:0])) == []


def test_packing_groups_records_by_bucket_and_preserves_order():
    batch = packed(pa.record_batch({"x": [1, 2, 3, 4]}), np.array([300, 0, 300, 7]))
    assert batch.to_pydict() == {"bucket": [0, 7, 300], "x": [[2], [4], [1, 3]]}
    assert unpack_records(batch[1:]).to_pydict() == {"x": [4, 1, 3]}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_components_finds_minimum_reachable_node(edges):
    src, dst = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(union_components(np.arange(20), src, dst))
    ) == reference_connected_components(range(20), edges)


def test_connected_components_merge_across_contraction_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 440)),
        (7000, 7000),
    ]
    edges_df = create_df(spark, "a long, b long", edges).repartition(5)
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert collect_sorted_rows(linked_groups(edges_df, links_per_task=25)) == expected


def test_prefix_scan_accumulates_across_chunk_boundaries(spark):
    arrays = [
        [value * 7 % 11 for value in range(size)] for size in (0, 1, 255, 256, 257, 700)
    ]
    df = create_df(spark, "v array<int>", [(values,) for values in arrays])
    prefix_sums = df.select(prefix_scan(F.col("v"), lambda total, value: total + value))
    assert [row[0] for row in prefix_sums.collect()] == [
        list(accumulate(v, initial=0)) for v in arrays
    ]


def test_cli_writes_query_result(spark, data_root, tmp_path):
    main(["document_shards", str(data_root / "sf0.001"), f"{tmp_path}/shards"])
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 200
