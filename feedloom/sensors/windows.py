"""Window aggregates over typed readings. NaN and infinite measures are ignored throughout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.numbers import finite
from feedloom.functions.times import DAY, HOUR, MINUTE, period_start
from feedloom.operators.windows import (
    DEFAULT_DELAY,
    QUARTER_HOURS,
    SLIDING,
    MergeableAggregates,
    TimeWindowSpec,
    aggregate_panes,
    aggregate_windows,
    filter_valid_event_times,
)
from feedloom.sensors.wire import MEASURES
from feedloom.sources.tables import read_table

AVERAGES = MergeableAggregates(
    temp_avg=("avg", "ambient_temperature"),
    humidity_avg=("avg", "humidity"),
    max_radiation_level=("max", "radiation_level"),
    reading_count=("count", "*"),
)

ROLLUP = MergeableAggregates(
    reading_count=("count", "*"),
    temp_avg=("avg", "ambient_temperature"),
    temp_min=("min", "ambient_temperature"),
    temp_max=("max", "ambient_temperature"),
    humidity_avg=("avg", "humidity"),
    max_radiation_level=("max", "radiation_level"),
)
GRAINS = {"quarter_hour": 15 * MINUTE, "hour": HOUR, "day": DAY}


@dataclass(frozen=True)
class WindowSettings:
    """User configuration for a window job, with duration strings and SQL aggregate expressions."""

    keys: Sequence[str]
    length: str
    slide: str
    aggregates: Mapping[str, str]

    def __post_init__(self) -> None:
        TimeWindowSpec.of(self.length, self.slide)
        if not self.aggregates:
            raise ValueError("at least one aggregate is needed")
        names = [
            name.lower()
            for name in (*self.keys, "start_time", "end_time", *self.aggregates)
        ]
        if len({"window", *names}) <= len(names):
            raise ValueError(
                f"result columns must differ from each other and 'window': {names}"
            )


HOURLY_CONDITIONS = WindowSettings(
    keys=("sensor_uuid",),
    length="60 minutes",
    slide="25 minutes",
    aggregates={
        "light_avg": "avg(photosensor)",
        "temp_range": "max(ambient_temperature) - min(ambient_temperature)",
        "humid_share": "avg(cast(humidity > 80 AS double))",
        "reading_count": "count(*)",
    },
)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Drop readings without an ``event_time`` and replace NaN and infinite measures with null."""
    return filter_valid_event_times(readings).withColumns(
        {name: finite(F.col(name)) for name in MEASURES}
    )


def compute_sliding_averages(
    readings: DataFrame, delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Compute ``AVERAGES`` per sensor and sliding window (batch or streaming)."""
    events = clean_readings(readings)
    return aggregate_windows(events, ["sensor_uuid"], SLIDING, AVERAGES.direct(), delay)


def aggregate_configured_windows(
    readings: DataFrame, settings: WindowSettings
) -> DataFrame:
    """Apply a user-configured window aggregation, rejecting invalid settings before reading data."""
    window_spec = TimeWindowSpec.of(settings.length, settings.slide)
    try:
        aggregates = [
            F.expr(sql).alias(name) for name, sql in settings.aggregates.items()
        ]
        return aggregate_windows(
            clean_readings(readings), settings.keys, window_spec, aggregates
        )
    except AnalysisException as error:
        raise ValueError(f"bad window settings: {error.getMessage()}") from error


def compute_rollups(readings: DataFrame) -> DataFrame:
    """Compute ``ROLLUP`` at every grain, per sensor and fleet-wide (with a null ``sensor_uuid``).

    Readings are aggregated once, into 15-minute partial aggregates. Coarser grains merge their
    sums and counts, so every reading has the same weight.
    """
    quarter_hour = period_start(F.col("epoch_seconds"), min(GRAINS.values())).alias(
        "quarter"
    )
    partials = (
        clean_readings(readings)
        .groupBy("sensor_uuid", quarter_hour)
        .agg(*ROLLUP.partial())
    )
    periods_sql = ", ".join(
        f"struct('{grain}' AS grain, timestamp_seconds(quarter - quarter % {length}) AS start_time)"
        for grain, length in GRAINS.items()
    )
    per_sensor = (
        partials.selectExpr("*", f"inline(array({periods_sql}))")
        .groupBy("grain", "start_time", "sensor_uuid")
        .agg(*ROLLUP.merged())
        .withColumn("sensor_count", F.lit(1).cast("bigint"))
    )
    fleet = per_sensor.groupBy("grain", "start_time").agg(
        *ROLLUP.merged(), F.expr("count(*) AS sensor_count")
    )
    reading_count, *measures = ROLLUP.final()
    return per_sensor.unionByName(fleet, allowMissingColumns=True).select(
        "grain", "start_time", "sensor_uuid", reading_count, "sensor_count", *measures
    )


def sensor_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor job's sliding windows over the whole archive in one batch."""
    return compute_sliding_averages(read_table(spark, data_dir, "sensor_readings"))


def sensor_sliding_windows_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same sliding windows by merging 5-minute panes, for high-frequency sensors."""
    events = clean_readings(read_table(spark, data_dir, "sensor_readings"))
    return aggregate_panes(events, ["sensor_uuid"], SLIDING, AVERAGES)


def sensor_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages per sensor and 15-minute tumbling window over the whole archive."""
    events = clean_readings(read_table(spark, data_dir, "sensor_readings"))
    return aggregate_windows(events, ["sensor_uuid"], QUARTER_HOURS, AVERAGES.direct())


def sensor_configured_windows(
    spark: SparkSession, data_dir: str, settings: WindowSettings = HOURLY_CONDITIONS
) -> DataFrame:
    """Run a window job with configurable keys, length, slide and SQL aggregates."""
    return aggregate_configured_windows(
        read_table(spark, data_dir, "sensor_readings"), settings
    )


def sensor_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute, hourly and daily rollups, per sensor and fleet-wide."""
    return compute_rollups(read_table(spark, data_dir, "sensor_readings"))
