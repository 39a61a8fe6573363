"""Incrementally updated 15-minute averages over a plain text stream of JSON lines.

{"sensor_id":"probe-1","timestamp":1730548800,"temperature":21.5,"humidity":64}
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.json_members import with_json_fields
from feedloom.functions.numbers import finite
from feedloom.operators.windows import (
    DEFAULT_DELAY,
    QUARTER_HOURS,
    MergeableAggregates,
    aggregate_windows,
    filter_valid_event_times,
)
from feedloom.sinks.keyed import KeyedSink, KeyedTable, Layout, QueryableSink
from feedloom.streaming.backlog import backlog
from feedloom.streaming.jobs import (
    DEFAULT_TRIGGER,
    UNTIL_DRAINED,
    ZERO_INTERVAL_TRIGGER,
    Job,
    Stream,
)
from feedloom.streaming.replay import (
    DEFAULT_CUTS,
    DeliveryTaggingSink,
    replay_by_arrival,
)
from feedloom.workspace import create_work_folder

LINE_MEANS = Layout(
    "sensor_line_means",
    key={"sensor_id": "string", "start_time": "timestamp", "end_time": "timestamp"},
    values={"line_count": "bigint", "temp_avg": "double", "humidity_avg": "double"},
)

# Include the delivery number in the key so that a revision does not overwrite the previous one.
LINE_MEANS_CHANGELOG = replace(
    LINE_MEANS,
    name="sensor_line_changelog",
    key={"delivery_no": "int", **LINE_MEANS.key},
)

_LINE_SCHEMA = "sensor_id string, timestamp bigint, temperature double, humidity double"
_MEANS = MergeableAggregates(
    line_count=("count", "*"),
    temp_avg=("avg", "temperature"),
    humidity_avg=("avg", "humidity"),
)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` as JSON. Missing, malformed and non-finite values become null."""
    return with_json_fields(lines, "line", F.col("line_text"), _LINE_SCHEMA).select(
        "line.sensor_id",
        F.col("line.timestamp").alias("epoch_seconds"),
        finite(F.col("line.temperature")).alias("temperature"),
        finite(F.col("line.humidity")).alias("humidity"),
    )


def line_means(lines: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Average temperature and humidity per sensor and 15-minute window (batch or streaming)."""
    events = filter_valid_event_times(decode_lines(lines))
    return aggregate_windows(
        events, ["sensor_id"], QUARTER_HOURS, _MEANS.direct(), delay
    )


def start_line_means(
    lines: DataFrame,
    table: KeyedSink,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    delay: str = DEFAULT_DELAY,
) -> Job:
    """Upsert the groups changed by each micro-batch, including open windows.

    A window is evicted from state once the watermark passes it; later lines do not update it.
    """
    stream_config = Stream("sensor-line-means", checkpoint, trigger_interval)
    return stream_config.into_table(line_means(lines, delay), table, mode="update")


def serve_line_means(
    lines: DataFrame,
    view_name: str,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
) -> Job:
    """Start the aggregation and expose its results as the session view ``view_name``.

    Rows are stored alongside the checkpoint rather than in memory, so they survive a restart.
    """
    table = KeyedTable(lines.sparkSession, f"{checkpoint}/{view_name}", LINE_MEANS)
    return start_line_means(
        lines, QueryableSink(table, view_name), checkpoint, trigger_interval
    )


def sensor_lines_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a queryable table of 15-minute averages per sensor from the line stream."""
    checkpoint = create_work_folder(spark, "line-means")
    with backlog(spark, data_dir, "sensor_lines") as lines:
        serve_line_means(lines, LINE_MEANS.name, checkpoint, UNTIL_DRAINED).wait()
    return spark.table(LINE_MEANS.name).drop("line_count")


def sensor_update_changelog_stream(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTS
) -> DataFrame:
    """Replay the lines one delivery at a time and return a changelog of the 15-minute averages."""
    work_dir = create_work_folder(spark, "line-changelog")
    table = KeyedTable.under(spark, work_dir, LINE_MEANS_CHANGELOG)
    with replay_by_arrival(spark, data_dir, "sensor_lines", cutoffs) as replay:
        sink = DeliveryTaggingSink(table, replay)
        replay.feed(
            start_line_means(
                replay.stream(), sink, f"{work_dir}/checkpoint", ZERO_INTERVAL_TRIGGER
            )
        )
    return table.read()
