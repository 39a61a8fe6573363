"""Tests for partition routing and rebalancing a topic across more partitions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedloom.schemas import BROKER_RECORD
from feedloom.sources.tables import MIN_SPLIT_BYTES, repartition_if_small
from feedloom.sources.topics import TopicTable
from feedloom.topics.maintenance import WIDE_PRICE_ROUTING, price_topic_rebalance
from feedloom.topics.routing import Routing
from tests.plans import get_physical_plan
from tests.support import (
    assert_rows_equal,
    collect_sorted_dicts,
    create_df,
    records,
    stored_rows,
)


@pytest.mark.parametrize("pinned", [{"a": 2}, {"a": -1}, {"a": 0, "b": 1}])
def test_routing_requires_valid_partition_for_every_key(pinned):
    with pytest.raises(ValueError):
        Routing(pinned, partitions=2)


def test_unpinned_keys_are_distributed_across_unpinned_partitions(spark):
    partition_col = WIDE_PRICE_ROUTING.partition_of(F.expr("concat('S', id)"))
    partition_sizes = dict(spark.range(500).groupBy(partition_col).count().collect())
    assert set(partition_sizes) == set(range(2, 16))
    assert max(partition_sizes.values()) <= 500 / 7


def test_rebalance_keeps_each_key_in_one_partition_and_preserves_order(
    spark, data_dir, many_slices
):
    columns = ("partition_no", "record_offset", "record_key", "payload")
    original_rows = sorted(
        tuple(map(row.get, columns)) for row in stored_rows(data_dir, "price_topic")
    )
    key_counts, expected = Counter(), []
    for partition, offset, key, payload in original_rows:
        key_counts[key] += 1
        expected.append((partition, offset, key, payload, key_counts[key]))
    rebalanced_df = price_topic_rebalance(spark, data_dir)
    assert_rows_equal(rebalanced_df.select(*columns, "key_position"), expected)

    positions_by_key = defaultdict(list)
    offsets_by_partition = defaultdict(list)
    for row in collect_sorted_dicts(rebalanced_df):
        positions_by_key[row["record_key"]].append(
            (row["new_partition"], row["new_offset"])
        )
        offsets_by_partition[row["new_partition"]].append(row["new_offset"])
    for key, positions in positions_by_key.items():
        (partition,) = {partition for partition, _ in positions}
        assert partition in {b"AAPL": [0], b"MSFT": [1]}.get(key, range(2, 16))
        assert positions == sorted(positions)
    for offsets in offsets_by_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))


def test_topic_table_read_prunes_partitions(spark, tmp_path):
    topics = TopicTable(spark, str(tmp_path))
    topics.write(
        create_df(spark, BROKER_RECORD, records(["a"]) + records(["b"], partition_no=1))
    )
    partition_df = topics.read("test", [1])
    assert [row["payload"] for row in collect_sorted_dicts(partition_df)] == [b"b"]
    assert "DataFilters: []" in get_physical_plan(partition_df)


def test_input_with_one_split_per_core_is_not_repartitioned(spark, tmp_path):
    with open(tmp_path / "large", "wb") as file:
        file.truncate(spark.sparkContext.defaultParallelism * MIN_SPLIT_BYTES)
    df = spark.range(1)
    assert repartition_if_small(df, str(tmp_path)) is df
