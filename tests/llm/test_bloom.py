from __future__ import annotations

import pytest

from feedloom.llm.bloom import bloom_semi_join, bloom_anti_join


@pytest.mark.parametrize(("words", "most_others"), [(1, 19_000), (250, 300)])
def test_semi_join_returns_each_match_once_at_any_saturation(spark, words, most_others):
    probe_df = spark.range(20_000)
    build_df = probe_df.filter("id < 1000")
    matched = bloom_semi_join(probe_df, build_df.union(build_df), "xxhash64(id)", words)
    ids = sorted(row.id for row in matched.collect())
    assert ids[:1_000] == list(range(1_000)) and len(ids) - 1_000 <= most_others


def test_semi_join_with_empty_build_side_returns_no_rows(spark):
    assert bloom_semi_join(spark.range(100), spark.range(0), "xxhash64(id)").isEmpty()


def test_semi_and_anti_joins_are_complementary_with_saturated_filter(spark):
    args = spark.range(500), spark.range(40), "xxhash64(id)", 2
    matched = bloom_semi_join(*args).collect()
    unmatched = bloom_anti_join(*args).collect()
    assert len(matched) > 40 and unmatched
    assert sorted(row.id for row in matched + unmatched) == list(range(500))
