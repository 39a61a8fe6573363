"""End-to-end sensor and market pipelines: land a feed in a topic, then aggregate that topic.

Each pipeline writes everything under one folder: ``topics``, ``notices``, ``quarantine``, the
result table, and ``checkpoint``, which holds one checkpoint per stage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from feedloom.feeds.landing import (
    MARKET_CHANNELS,
    SENSOR_CHANNELS,
    landing_table,
    start_landing,
)
from feedloom.market.aggregates import MARKET_ORDER_AGG, start_order_aggregates
from feedloom.sensors.averages import (
    SENSOR_AVERAGES,
    start_sensor_averages,
    with_double_means,
)
from feedloom.sinks.keyed import KeyedTable
from feedloom.streaming.backlog import backlog
from feedloom.streaming.jobs import DEFAULT_TRIGGER, UNTIL_DRAINED, Job
from feedloom.workspace import create_work_folder


def start_sensor_pipeline(
    messages: DataFrame, folder: str, trigger_interval: str | None = DEFAULT_TRIGGER
) -> Job:
    """Start the pipeline from feed messages to the ``sensor_averages`` table in ``folder``."""
    table = KeyedTable.under(messages.sparkSession, folder, SENSOR_AVERAGES)

    def start_aggregation(records: DataFrame, checkpoint: str) -> Job:
        quarantine_path = f"{folder}/quarantine"
        return start_sensor_averages(
            records, table, quarantine_path, checkpoint, trigger_interval
        )

    return _land_and_aggregate(
        messages, SENSOR_CHANNELS, start_aggregation, folder, trigger_interval
    )


def start_market_pipeline(
    messages: DataFrame, folder: str, trigger_interval: str | None = DEFAULT_TRIGGER
) -> Job:
    """Start the pipeline from feed messages to the ``market_order_agg`` table in ``folder``."""
    table = KeyedTable.under(messages.sparkSession, folder, MARKET_ORDER_AGG)

    def start_aggregation(records: DataFrame, checkpoint: str) -> Job:
        return start_order_aggregates(records, table, checkpoint, trigger_interval)

    return _land_and_aggregate(
        messages, MARKET_CHANNELS, start_aggregation, folder, trigger_interval
    )


def _land_and_aggregate(
    messages: DataFrame,
    channels: Mapping[str, str],
    start_aggregation: Callable[[DataFrame, str], Job],
    folder: str,
    trigger_interval: str | None,
) -> Job:
    """Run both stages concurrently, or finish landing first if the trigger is ``UNTIL_DRAINED``."""
    (topic,) = set(channels.values())
    topics = landing_table(messages.sparkSession, f"{folder}/topics")
    checkpoint = f"{folder}/checkpoint/{topic}"
    notices_path = f"{folder}/notices/{topic}"
    landing_job = start_landing(
        messages, channels, topics, notices_path, checkpoint, trigger_interval
    )
    if trigger_interval is UNTIL_DRAINED:
        landing_job.wait()
    return landing_job.then(lambda: start_aggregation(topics.stream(topic), checkpoint))


def sensor_feed_to_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sensor feed and stream its topic into the keyed table of windowed averages."""
    folder = create_work_folder(spark, "sensor-path")
    with backlog(spark, data_dir, "feed_messages") as messages:
        start_sensor_pipeline(messages, folder, UNTIL_DRAINED).wait()
    return with_double_means(KeyedTable.under(spark, folder, SENSOR_AVERAGES).read())


def market_feed_to_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order feed and stream its topic into the keyed aggregate table."""
    folder = create_work_folder(spark, "market-path")
    with backlog(spark, data_dir, "feed_messages") as messages:
        start_market_pipeline(messages, folder, UNTIL_DRAINED).wait()
    return KeyedTable.under(spark, folder, MARKET_ORDER_AGG).read()
