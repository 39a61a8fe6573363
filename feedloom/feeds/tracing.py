"""Trace feed messages to their topic offsets, and quarantined records back to their messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds.landing import CHANNELS, landing_table, start_landing
from feedloom.operators.joins import broadcast_if_small
from feedloom.schemas import MARKET_TOPIC, SENSOR_TOPIC
from feedloom.sensors.wire import get_rejected_readings
from feedloom.sinks.files import write_table
from feedloom.sources.topics import DEFAULT_PARTITIONS
from feedloom.streaming.jobs import UNTIL_DRAINED
from feedloom.streaming.replay import DEFAULT_CUTS, replay_by_arrival
from feedloom.workspace import create_work_folder

PARTITION_KEY_COLUMNS = ["topic", "partition_no"]
RECORD_KEY_COLUMNS = [*PARTITION_KEY_COLUMNS, "record_offset"]


def with_reject_reasons(landed_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Left-join the quarantine ``reject_reason`` to landed records on topic, partition and offset."""
    reasons_df = quarantined_df.select(
        *RECORD_KEY_COLUMNS, F.col("reason").alias("reject_reason")
    )
    return landed_df.join(reasons_df, RECORD_KEY_COLUMNS, "left")


def feed_message_trace(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTS[1],
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Land the feeds in two runs and return each message's run, topic offset and reject reason."""
    folder = create_work_folder(spark, "feed-trace")
    topics = landing_table(spark, f"{folder}/topics", num_partitions)
    landing_args = (
        CHANNELS,
        topics,
        f"{folder}/notices",
        f"{folder}/checkpoint",
        UNTIL_DRAINED,
    )

    def read_landed() -> DataFrame:
        return topics.read(SENSOR_TOPIC).unionByName(topics.read(MARKET_TOPIC))

    two_batch_replay = replay_by_arrival(
        spark, data_dir, "feed_messages", [cutoff], arrival="published_at"
    )
    with two_batch_replay as replay:
        deliveries = replay.deliveries()
        next(deliveries)
        start_landing(replay.stream(), *landing_args).wait()
        max_offsets = (
            read_landed()
            .groupBy(*PARTITION_KEY_COLUMNS)
            .agg(F.max("record_offset").alias("end"))
        )
        first_run_offsets = broadcast_if_small(max_offsets)
        next(deliveries)
        start_landing(replay.stream(), *landing_args).wait()

    quarantined_df = write_table(
        get_rejected_readings(topics.read(SENSOR_TOPIC)), f"{folder}/quarantine"
    )
    return with_reject_reasons(
        read_landed().join(first_run_offsets, PARTITION_KEY_COLUMNS, "left"),
        quarantined_df,
    ).selectExpr(
        "message_id",
        "topic",
        "string(payload) AS payload",
        "if(record_offset <= end, 1, 2) AS run_no",
        "partition_no",
        "record_offset",
        "reject_reason",
    )
