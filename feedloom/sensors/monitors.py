"""Stateful streams over typed readings: hourly aggregates, deduplication, latest state and sessions.

Each is a streaming aggregation, so rows are partially aggregated on the map side before being
shuffled to the partition that holds a key's state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import duration_seconds
from feedloom.operators.latest import get_latest_records
from feedloom.operators.windows import (
    DEFAULT_DELAY,
    QUARTER_HOURS,
    TimeWindowSpec,
    flatten_window,
    filter_valid_event_times,
)
from feedloom.sensors.windows import clean_readings
from feedloom.sensors.wire import MEASURES
from feedloom.sinks.files import read_batches, write_batch
from feedloom.sinks.keyed import KeyedSink, Layout
from feedloom.streaming.backlog import drain_into_table
from feedloom.streaming.jobs import (
    DEFAULT_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    Job,
    Stream,
    batch_name,
)
from feedloom.streaming.replay import DEFAULT_CUTS, replay_by_arrival
from feedloom.workspace import create_work_folder

SENSOR_HOURS = Layout(
    "sensor_hours",
    key={"sensor_uuid": "string", "start_time": "timestamp", "end_time": "timestamp"},
    values={
        "window_count": "bigint",
        "temp_avg": "double",
        "humidity_avg": "double",
        "peak_temp_avg": "double",
    },
)

SENSOR_STATE = Layout(
    "sensor_state",
    key={"sensor_uuid": "string"},
    values={
        "reading_id": "bigint",
        "last_time": "timestamp",
        "ambient_temperature": "double",
        "humidity": "double",
        "radiation_level": "double",
        "reading_count": "bigint",
    },
)

SENSOR_SESSIONS = Layout(
    "sensor_sessions",
    key={"sensor_uuid": "string", "first_time": "timestamp"},
    values={"last_time": "timestamp", "reading_count": "bigint", "temp_avg": "double"},
)

DISTINCT_READING_SCHEMA = (
    "sensor_uuid string, event_time timestamp, photosensor double, radiation_level double, "
    "humidity double, ambient_temperature double"
)


def aggregate_hourly_windows(
    readings: DataFrame, delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Roll up each sensor's 15-minute averages by hour, weighting every window equally."""
    quarter_hourly = (
        clean_readings(readings)
        .withWatermark("event_time", delay)
        .groupBy("sensor_uuid", QUARTER_HOURS.over("event_time"))
        .agg(
            F.expr("avg(ambient_temperature) AS temperature"),
            F.expr("avg(humidity) AS humidity"),
        )
    )
    hourly = quarter_hourly.groupBy(
        "sensor_uuid", TimeWindowSpec.of("1 hour").over("window")
    ).agg(
        F.expr("count(*) AS window_count"),
        F.expr("avg(temperature) AS temp_avg"),
        F.expr("avg(humidity) AS humidity_avg"),
        F.expr("max(temperature) AS peak_temp_avg"),
    )
    return flatten_window(hourly)


def sessions(
    readings: DataFrame, gap: str = "10 minutes", delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Sessionize each sensor's readings, ending a session after more than ``gap`` of inactivity."""
    return (
        clean_readings(readings)
        .withWatermark("event_time", delay)
        .groupBy("sensor_uuid", F.session_window("event_time", gap))
        .agg(
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
            F.expr("count(*) AS reading_count"),
            F.expr("avg(ambient_temperature) AS temp_avg"),
        )
        .drop("session_window")
    )


def get_latest_state(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest reading (by event time, then ID) and total reading count."""
    return get_latest_records(
        filter_valid_event_times(readings).withColumnRenamed("event_time", "last_time"),
        keys=["sensor_uuid"],
        order=["last_time", "reading_id"],
        values=[
            "reading_id",
            "last_time",
            "ambient_temperature",
            "humidity",
            "radiation_level",
        ],
        also=[F.expr("count(*) AS reading_count")],
    )


def mark_silent(state: DataFrame, timeout: str = "15 minutes") -> DataFrame:
    """Add a ``silent`` flag for sensors whose latest reading lags the fleet's by over ``timeout``.

    The flag is computed at read time, since an inactive sensor sends nothing to update its row.
    """
    fleet_latest_time = state.select(F.max(F.unix_seconds("last_time"))).scalar()
    idle_seconds = fleet_latest_time - F.unix_seconds("last_time")
    return state.withColumn("silent", idle_seconds > duration_seconds(timeout))


def deduplicate_readings(readings: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Emit each distinct reading in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a reading to one task, while aggregation
    combines them on the map side. A group is new if all its rows have the same batch timestamp.
    """
    # The watermark starts at the epoch; add one second so a reading at time 0 is not dropped as late.
    shifted_time = F.expr("timestamp_seconds(epoch_seconds + 1)")
    timestamped = filter_valid_event_times(readings).withColumns(
        {"clock": shifted_time, "batch_time": F.current_timestamp()}
    )
    return (
        timestamped.withWatermark("clock", delay)
        .groupBy("clock", "sensor_uuid", *MEASURES)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .selectExpr(
            "sensor_uuid", "clock - INTERVAL '1' SECOND AS event_time", *MEASURES
        )
    )


def start_hourly_figures(
    readings: DataFrame,
    table: KeyedSink,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
) -> Job:
    """Write each window from ``aggregate_hourly_windows`` once, after the watermark passes it."""
    stream_config = Stream("sensor-hours", checkpoint, trigger_interval)
    return stream_config.into_table(aggregate_hourly_windows(readings), table)


def start_sessions(
    readings: DataFrame,
    table: KeyedSink,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
) -> Job:
    """Write each session once, after the watermark closes it and no reading can extend it."""
    stream_config = Stream("sensor-sessions", checkpoint, trigger_interval)
    return stream_config.into_table(sessions(readings), table)


def start_latest_state(
    readings: DataFrame,
    table: KeyedSink,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
) -> Job:
    """Upsert the latest state of the sensors in each micro-batch. Late readings are never dropped."""
    stream_config = Stream("sensor-state", checkpoint, trigger_interval)
    return stream_config.into_table(get_latest_state(readings), table, mode="update")


def start_deduplication(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
) -> Job:
    """Append each distinct reading to ``path`` once; readings behind the watermark are dropped."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_name(batch, batch_id))

    stream_config = Stream("sensor-deduplication", checkpoint, trigger_interval)
    return stream_config.for_each_batch(
        deduplicate_readings(readings), append_batch, mode="update"
    )


def sensor_hourly_of_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two chained streaming aggregations: 15-minute averages, then their hourly rollup."""
    return drain_into_table(
        spark, data_dir, "sensor_readings", start_hourly_figures, SENSOR_HOURS
    )


def sensor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's closed session windows, which show uptime and outages."""
    return drain_into_table(
        spark, data_dir, "sensor_readings", start_sessions, SENSOR_SESSIONS
    )


def sensor_latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a current-state table of each sensor's latest reading and flag inactive sensors."""
    state = drain_into_table(
        spark, data_dir, "sensor_readings", start_latest_state, SENSOR_STATE
    )
    return mark_silent(state)


def sensor_dedup_stream(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTS
) -> DataFrame:
    """Deduplicate a stream of readings, using a watermark to bound the state size."""
    work_dir = create_work_folder(spark, "sensor-deduplication")
    path = f"{work_dir}/readings"
    checkpoint = f"{work_dir}/checkpoint"
    with replay_by_arrival(spark, data_dir, "sensor_readings", cutoffs) as replay:
        replay.feed(
            start_deduplication(
                replay.stream(), path, checkpoint, ZERO_INTERVAL_TRIGGER
            )
        )
    return read_batches(spark, path, DISTINCT_READING_SCHEMA)
