"""Radiation alerts with hysteresis: one alert per episode, cleared below a lower threshold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.numbers import is_finite
from feedloom.functions.times import duration_seconds
from feedloom.operators.runs import find_threshold_episodes
from feedloom.operators.windows import DEFAULT_DELAY, filter_valid_event_times
from feedloom.sinks.keyed import KeyedSink, Layout
from feedloom.streaming.backlog import drain_into_table
from feedloom.streaming.jobs import DEFAULT_TRIGGER, Job, Stream
from feedloom.streaming.settling import MicroBatch, start_watermark_finalization

RADIATION_ALERTS = Layout(
    "radiation_alerts",
    key={"opening_reading_id": "bigint"},
    values={
        "sensor_uuid": "string",
        "opened_at": "timestamp",
        "cleared_at": "timestamp",
        "peak_level": "double",
        "reading_count": "bigint",
        "withdrawn": "boolean",
    },
)


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds: open at or above ``open_at`` and clear below ``clear_below``.

    The hysteresis band between them prevents flapping when the level is near a threshold.
    """

    open_at: float = 215.0
    clear_below: float = 210.0

    def __post_init__(self) -> None:
        if not self.clear_below <= self.open_at:
            raise ValueError(
                "the level that clears must not be above the level that opens"
            )


def start_radiation_alerts(
    readings: DataFrame,
    table: KeyedSink,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    thresholds: Thresholds = Thresholds(),
    delay: str = DEFAULT_DELAY,
) -> Job:
    """Stream open and cleared alerts into ``table``; apply ``filter_valid_alerts`` on read.

    Alerts are written immediately and updated by readings that arrive up to ``delay`` late. If a
    late reading moves an alert's start earlier, the original row is marked ``withdrawn``.
    """

    def find_episodes(df: DataFrame) -> DataFrame:
        columns = ("sensor_uuid", "epoch_seconds", "reading_id", "radiation_level")
        return find_threshold_episodes(
            df, *columns, thresholds.open_at, thresholds.clear_below, weight="weight"
        )

    def process_batch(batch: MicroBatch) -> DataFrame:
        finalized = batch.reuse(find_episodes(batch.final))
        # Carry each open alert forward as one reading at its peak, weighted by its reading count.
        open_alert_state = finalized.filter("cleared_at IS NULL").selectExpr(
            "sensor_uuid",
            "opened_at AS epoch_seconds",
            "opening_id AS reading_id",
            "peak AS radiation_level",
            "rows AS weight",
        )
        provisional = find_episodes(batch.pending.unionByName(open_alert_state))
        alerts = _episodes_to_alerts(
            finalized.filter("cleared_at IS NOT NULL").unionByName(provisional)
        )
        if batch.carried is not None:
            high_readings = batch.carried.filter(
                F.col("radiation_level") >= thresholds.open_at
            )
            withdrawal_candidates = high_readings.selectExpr(
                "reading_id AS opening_reading_id"
            )
            alerts = alerts.join(withdrawal_candidates, "opening_reading_id", "full")
        table.upsert(alerts.withColumn("withdrawn", F.isnull("opened_at")))
        return open_alert_state

    radiation_readings = (
        filter_valid_event_times(readings)
        .filter(is_finite(F.col("radiation_level")))
        .selectExpr(
            "sensor_uuid",
            "epoch_seconds",
            "reading_id",
            "radiation_level",
            "1L AS weight",
        )
    )
    config = Stream("radiation-alerts", checkpoint, trigger_interval)
    return start_watermark_finalization(
        radiation_readings, process_batch, config, duration_seconds(delay)
    )


def filter_valid_alerts(alerts: DataFrame) -> DataFrame:
    """Filter out alerts that were withdrawn because of late readings."""
    return alerts.filter("NOT withdrawn").drop("withdrawn")


def _episodes_to_alerts(episodes: DataFrame) -> DataFrame:
    return episodes.selectExpr(
        "opening_id AS opening_reading_id",
        "sensor_uuid",
        "timestamp_seconds(opened_at) AS opened_at",
        "timestamp_seconds(cleared_at) AS cleared_at",
        "peak AS peak_level",
        "rows AS reading_count",
    )


def radiation_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream and return one alert per sensor and radiation episode."""
    alerts = drain_into_table(
        spark, data_dir, "sensor_readings", start_radiation_alerts, RADIATION_ALERTS
    )
    return filter_valid_alerts(alerts)
