"""Rewind, compact and repartition the records of a single topic. Payloads are never decoded."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.joins import broadcast_if_small
from feedloom.operators.latest import get_latest_records
from feedloom.operators.ordering import number_rows
from feedloom.sinks.files import write_table
from feedloom.sources.tables import read_table
from feedloom.topics.routing import Routing
from feedloom.workspace import create_work_folder

DEFAULT_REWIND_TIME = datetime(2024, 11, 3, 0, 7, tzinfo=UTC)

# The two hottest symbols each get a dedicated partition.
WIDE_PRICE_ROUTING = Routing({"AAPL": 0, "MSFT": 1}, partitions=16)


def rewind(records: DataFrame, start_time: datetime) -> DataFrame:
    """Return each partition's records from ``start_offset`` onward.

    ``start_offset`` is the first offset with a timestamp at or after ``start_time``. Timestamps can
    be out of order, so later offsets with earlier timestamps are replayed too.
    """
    since_start = records.filter(F.col("arrived_at") >= start_time)
    offsets = since_start.groupBy("partition_no").agg(
        F.expr("min(record_offset) AS start_offset")
    )
    joined = records.join(broadcast_if_small(offsets), "partition_no")
    return joined.filter("record_offset >= start_offset")


def compact(records: DataFrame) -> DataFrame:
    """Return the latest record per partition and key, with a count of ``superseded`` records.

    A key is deleted if its latest record is a tombstone (null payload). Null keys are dropped.
    """
    keys = ["partition_no", "record_key"]
    value_cols = [name for name in records.columns if name not in keys]
    keyed = records.filter("record_key IS NOT NULL")
    latest = get_latest_records(
        keyed,
        keys,
        ["record_offset"],
        value_cols,
        [F.expr("count(*) - 1 AS superseded")],
    )
    return latest.filter("payload IS NOT NULL")


def rebalance(records: DataFrame, routing: Routing) -> DataFrame:
    """Add ``new_partition``, a contiguous ``new_offset`` and a 1-based ``key_position`` per key.

    Records with the same key stay ordered by their original partition and offset.
    """
    routed = records.withColumn(
        "new_partition", routing.partition_of(F.col("record_key"))
    )
    numbered = number_rows(
        routed,
        order=["new_partition", "record_key", "partition_no", "record_offset"],
        numberings={
            "new_offset": ["new_partition"],
            "earlier": ["new_partition", "record_key"],
        },
    )
    return numbered.withColumn("key_position", F.col("earlier") + 1).drop("earlier")


def topic_replay_from_time(
    spark: SparkSession, data_dir: str, start_time: datetime = DEFAULT_REWIND_TIME
) -> DataFrame:
    """Rewind the order topic to a point in time, e.g. to replay it after an outage."""
    replayed = rewind(read_table(spark, data_dir, "market_topic"), start_time)
    return replayed.select(
        "partition_no", "record_offset", "start_offset", "arrived_at", "payload"
    )


def price_topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the price topic to the latest record per key, applying tombstones."""
    path = f"{create_work_folder(spark, 'topic-compaction')}/records"
    compacted = compact(read_table(spark, data_dir, "price_topic"))
    stored = write_table(compacted, path, ["partition_no"])
    return stored.select(
        "partition_no", "record_offset", "record_key", "payload", "superseded"
    )


def price_topic_rebalance(
    spark: SparkSession, data_dir: str, routing: Routing = WIDE_PRICE_ROUTING
) -> DataFrame:
    """Republish the price topic over more partitions, keeping each key co-located and in order."""
    rebalanced = rebalance(read_table(spark, data_dir, "price_topic"), routing)
    path = f"{create_work_folder(spark, 'topic-rebalance')}/records"
    stored = write_table(rebalanced, path, ["new_partition"])
    source_cols = ("partition_no", "record_offset", "record_key", "payload")
    return stored.select(*source_cols, "key_position", "new_partition", "new_offset")
