"""Run the sensor and order window aggregation jobs concurrently.

In production, ``run_service`` takes a ``KafkaTopics`` source and two ``WideColumnTable`` sinks and
runs until it is stopped. The two named queries run the same jobs on recorded topics and Parquet
tables, and terminate once all records have been processed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.market import aggregates
from feedloom.market.aggregates import MARKET_ORDER_AGG, start_order_aggregates
from feedloom.schemas import MARKET_TOPIC, SENSOR_TOPIC
from feedloom.sensors import averages
from feedloom.sensors.averages import SENSOR_AVERAGES, start_sensor_averages
from feedloom.sinks.keyed import KeyedSink, KeyedTable
from feedloom.sources.tables import read_table, table_path
from feedloom.sources.topics import RecordedTopics, TopicSource
from feedloom.streaming.backlog import state_sized_for
from feedloom.streaming.jobs import DEFAULT_TRIGGER, UNTIL_DRAINED, Job
from feedloom.streaming.progress import (
    STREAM_PROGRESS,
    ProgressRecorder,
    FailureCountingSink,
)
from feedloom.workspace import create_work_folder

_RECORDED_TABLES = {SENSOR_TOPIC: "sensor_topic", MARKET_TOPIC: "market_topic"}

_TOPIC_BY_STREAM = {
    averages.STREAM_NAME: SENSOR_TOPIC,
    averages.QUARANTINE_STREAM_NAME: SENSOR_TOPIC,
    aggregates.STREAM_NAME: MARKET_TOPIC,
}


def start_window_jobs(
    topics: TopicSource,
    sensor_table: KeyedSink,
    market_table: KeyedSink,
    folder: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
) -> Job:
    """Start both jobs, storing their checkpoints and the sensor quarantine under ``folder``."""
    checkpoint_path = f"{folder}/checkpoint"
    quarantine_path = f"{folder}/quarantine"
    readings_df = topics.stream(SENSOR_TOPIC)
    orders_df = topics.stream(MARKET_TOPIC)
    return start_order_aggregates(
        orders_df, market_table, checkpoint_path, trigger_interval
    ).then(
        lambda: start_sensor_averages(
            readings_df,
            sensor_table,
            quarantine_path,
            checkpoint_path,
            trigger_interval,
        )
    )


def run_service(
    spark: SparkSession,
    topics: TopicSource,
    sensor_table: KeyedSink,
    market_table: KeyedSink,
    folder: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    initial_backlog: Mapping[str, int] | None = None,
    stop_when: Callable[[Job], bool] | None = None,
) -> None:
    """Run both jobs until they end or ``stop_when`` is true, recording ``stream_progress``.

    If one stream fails, the others are stopped and its error is raised, so that an application
    restart recovers all of them from their checkpoints. For topics that don't report their
    backlog, ``initial_backlog`` maps each stream name to its record count at startup.
    """
    sinks = {
        averages.STREAM_NAME: FailureCountingSink(sensor_table),
        aggregates.STREAM_NAME: FailureCountingSink(market_table),
    }
    job = start_window_jobs(topics, *sinks.values(), folder, trigger_interval)
    progress = KeyedTable.under(spark, folder, STREAM_PROGRESS)
    ProgressRecorder(spark, job, progress, initial_backlog, sinks).supervise(
        stop_when=stop_when
    )


def _recorded_topics(spark: SparkSession, data_dir: str) -> RecordedTopics:
    paths = {
        topic: table_path(data_dir, name) for topic, name in _RECORDED_TABLES.items()
    }
    return RecordedTopics(spark, paths)


def _window_tables(spark: SparkSession, folder: str) -> list[KeyedTable]:
    return [
        KeyedTable.under(spark, folder, spec)
        for spec in (SENSOR_AVERAGES, MARKET_ORDER_AGG)
    ]


def live_broker_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded topics through the service and count stored rows per table and window.

    The input is bounded, so it is drained immediately instead of on the service's 3-minute trigger.
    """
    folder = create_work_folder(spark, "service")
    topics = _recorded_topics(spark, data_dir)
    tables = _window_tables(spark, folder)
    with state_sized_for(spark, *topics.paths.values()):
        run_service(spark, topics, *tables, folder, UNTIL_DRAINED)
    sensor_df, market_df = (
        table.read().select(
            F.lit(table.layout.name).alias("table_name"), "start_time", "end_time"
        )
        for table in tables
    )
    stored_df = sensor_df.unionByName(market_df)
    return stored_df.groupBy(*stored_df.columns).agg(F.expr("count(*) AS stored_rows"))


def live_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rate, duration, backlog, watermark, state size and failures for each micro-batch."""
    folder = create_work_folder(spark, "service")
    topics = _recorded_topics(spark, data_dir)
    record_counts = {
        topic: read_table(spark, data_dir, name).count()
        for topic, name in _RECORDED_TABLES.items()
    }
    backlog = {
        stream: record_counts[topic] for stream, topic in _TOPIC_BY_STREAM.items()
    }
    with state_sized_for(spark, *topics.paths.values()):
        run_service(
            spark,
            topics,
            *_window_tables(spark, folder),
            folder,
            UNTIL_DRAINED,
            backlog,
        )
    return KeyedTable.under(spark, folder, STREAM_PROGRESS).read()
