"""Land raw feed messages in topics, unchanged and unkeyed, so they can always be replayed."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.schemas import MARKET_TOPIC, SENSOR_TOPIC
from feedloom.sinks.files import write_batch
from feedloom.sources.topics import DEFAULT_PARTITIONS, Topics, TopicTable
from feedloom.streaming.backlog import backlog
from feedloom.streaming.jobs import (
    DEFAULT_TRIGGER,
    UNTIL_DRAINED,
    Job,
    Stream,
    batch_name,
)
from feedloom.workspace import create_work_folder

log = logging.getLogger(__name__)

SENSOR_CHANNELS = {"sensor-network": SENSOR_TOPIC}
MARKET_CHANNELS = {"market-orders": MARKET_TOPIC}
CHANNELS = SENSOR_CHANNELS | MARKET_CHANNELS

NOTICE_KINDS = ("status", "presence")


def lines_as_messages(lines: DataFrame, channel: str) -> DataFrame:
    """Convert each ``line_text`` of a plain-text feed to a message on ``channel``."""
    return lines.select(
        F.lit(None).cast("bigint").alias("message_id"),
        F.lit(channel).alias("channel"),
        F.lit("message").alias("kind"),
        F.col("line_text").alias("body"),
        F.current_timestamp().alias("published_at"),
    )


def to_topic_records(messages: DataFrame, channels: Mapping[str, str]) -> DataFrame:
    """Convert messages with a body and a mapped channel to records for that channel's topic."""
    channel = F.col("channel")
    topic = F.coalesce(
        *(F.when(channel == name, target) for name, target in channels.items())
    )
    routable_df = messages.filter("kind = 'message' AND body IS NOT NULL").filter(
        channel.isin(*channels)
    )
    return routable_df.select(
        "message_id",
        topic.alias("topic"),
        F.col("body").alias("payload"),
        F.col("published_at").alias("arrived_at"),
    )


def start_landing(
    messages: DataFrame,
    channels: Mapping[str, str],
    topics: Topics,
    notices_path: str,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
) -> Job:
    """Stream feed messages into topics, writing status and presence notices to ``notices_path``.

    The job's ``counts`` track the number of ``records`` and ``notices`` written in this run.
    """
    if not channels:
        raise ValueError("at least one channel must be mapped to a topic")
    counts: Counter[str] = Counter()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_df, batch_id)
        record_count = topics.write(to_topic_records(batch_df, channels), name).count
        notice_count = write_batch(
            batch_df.filter(F.col("kind").isin(*NOTICE_KINDS)), notices_path, name
        ).count()
        counts.update(records=record_count, notices=notice_count)
        log.info(
            "feed batch %d: %d records landed, %d notices",
            batch_id,
            record_count,
            notice_count,
        )

    stream_config = Stream("feed-landing", checkpoint, trigger_interval)
    return Job(stream_config.for_each_batch(messages, process_batch).queries, counts)


def landing_table(
    spark: SparkSession, path: str, num_partitions: int = DEFAULT_PARTITIONS
) -> TopicTable:
    """Return a topic table whose records include the ID of their source feed message."""
    return TopicTable(spark, path, "message_id bigint", num_partitions)


def feed_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw sensor and order feeds in their topics, and return the landed records."""
    folder = create_work_folder(spark, "feed-landing")
    topics = landing_table(spark, f"{folder}/topics")
    with backlog(spark, data_dir, "feed_messages") as messages:
        start_landing(
            messages,
            CHANNELS,
            topics,
            f"{folder}/notices",
            f"{folder}/checkpoint",
            UNTIL_DRAINED,
        ).wait()
    landed_df = topics.read(SENSOR_TOPIC).unionByName(topics.read(MARKET_TOPIC))
    return landed_df.selectExpr(
        "message_id",
        "topic",
        "string(record_key) AS record_key",
        "string(payload) AS payload",
    )
