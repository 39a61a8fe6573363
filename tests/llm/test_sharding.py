from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedloom.llm.queries import document_shards
from feedloom.llm.sharding import (
    assign_shards,
    jump_hash,
    rows_to_move,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    create_docs_df,
    uses_python_udf,
    with_extra_columns,
)
from tests.support import (
    collect_sorted_dicts,
    create_df,
    collect_sorted_rows,
    stored_rows,
)


def reference_jump_hash(seed: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        seed = (seed * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((seed >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list[dict]) -> None:
    shard_sizes = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot)
        for shard, size in sorted(shard_sizes.items())
        for slot in range(size)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    seeds_df = create_df(spark, "seed long", [(seed,) for seed in seeds])
    result_df = seeds_df.select(
        "seed", *(jump_hash(F.col("seed"), n).alias(f"of_{n}") for n in shard_counts)
    )
    expected = [
        (seed, *(reference_jump_hash(seed, n) for n in shard_counts)) for seed in seeds
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved_df = rows_to_move(spark.range(20_000), 8, 10, key_column="id")
    moved_counts = dict(collect_sorted_rows(moved_df.groupBy("new_shard").count()))
    assert moved_counts == {
        8: pytest.approx(2_000, rel=0.1),
        9: pytest.approx(2_000, rel=0.1),
    }


def test_int_and_long_keys_map_to_same_shard(spark):
    int_shard, long_shard = (
        shard_for_key(F.col("id").cast(dtype), 8) for dtype in ("int", "long")
    )
    assert spark.range(500).filter(int_shard != long_shard).isEmpty()


@pytest.mark.usefixtures("many_slices")
def test_null_and_duplicate_keys_get_contiguous_slots_regardless_of_partitioning(spark):
    rows = [
        (None, None),
        (None, "x"),
        (3, ""),
        (3, "y " * 200_000),
        *[(7, "same")] * 90,
    ]
    docs_df = create_docs_df(
        spark, [*rows, *((doc_id, "t") for doc_id in range(10, 200))]
    )
    result_df = assign_shards(docs_df, 4)
    actual = collect_sorted_dicts(result_df)
    assert len(actual) == 284 and not uses_python_udf(result_df)
    assert_contiguous_slots(actual)
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == 193
    assert (
        collect_sorted_dicts(assign_shards(docs_df.repartition(7, "text"), 4)) == actual
    )


def test_write_shards_partitions_by_shard_and_preserves_extra_columns(spark, tmp_path):
    sharded_df = assign_shards(
        with_extra_columns(documents(spark, "abcdefghijkl"), "shard", "slot"), 2
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert_extra_columns_preserved(spark.read.parquet(str(tmp_path / "out")))


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, ["a"]), 0)


def test_manifest_describes_every_document(spark, corpus_dir):
    manifest = collect_sorted_dicts(document_shards(spark, corpus_dir))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in stored_rows(corpus_dir, "documents")
    }
    metadata = {row["doc_id"]: (row["size"], row["text_crc32"]) for row in manifest}
    assert metadata == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert all(row["grown_shard"] in (row["shard"], 8) for row in manifest)
    assert {row["shard"] for row in manifest} == set(range(8))
    assert_contiguous_slots(manifest)


@pytest.mark.parametrize("texts", [[], [None, "", "é😀", *"abcdefgh"]])
def test_manifest_is_read_from_shard_files_containing_document_text(
    spark, tmp_path, texts
):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = document_shards(spark, str(tmp_path))
    shard_by_doc_id = dict(collect_sorted_rows(manifest_df.select("doc_id", "shard")))
    stored_docs = []
    for path in manifest_df.inputFiles():
        assert "/shard=" in path
        for row in spark.read.parquet(path).collect():
            assert f"/shard={shard_by_doc_id[row.doc_id]}/" in path
            stored_docs.append((row.doc_id, row.text))
    assert sorted(stored_docs) == list(enumerate(texts))
