"""Approximate distinct counts of active sensors, using stored, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import DAY, period_start
from feedloom.operators.windows import SLIDING, filter_valid_event_times
from feedloom.session import session_defaults
from feedloom.sinks.files import write_batch
from feedloom.sources.tables import read_table
from feedloom.workspace import create_work_folder

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# A task may hold this many sketches (64 MB) before Spark falls back to sort-based aggregation.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def write_activity_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Append a sensor sketch and reading count per 5-minute period to ``path``, and return them.

    Late data for the same periods can be appended too, since sketches are merged at query time.
    """
    period = period_start(F.col("epoch_seconds"), SLIDING.pane).alias("period")
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_uuid"), SKETCH_BITS).alias("sensors")
    sketches = (
        filter_valid_event_times(readings)
        .groupBy(period)
        .agg(F.expr("count(*) AS reading_count"), sketch)
    )
    with session_defaults(readings.sparkSession, _SKETCH_AGGREGATION_SETTINGS):
        return write_batch(sketches, path)


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Count readings and estimate distinct sensors per sliding window, per UTC day and overall."""

    def build_period(grain: str, start: Column) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"), F.timestamp_seconds(start).alias("start_time")
        )

    windows = F.transform(
        SLIDING.starts(F.col("period")), lambda start: build_period("window", start)
    )
    day = build_period("day", period_start(F.col("period"), DAY))
    periods = F.concat(
        windows, F.array(day, build_period("all", F.lit(None).cast("bigint")))
    )
    return (
        sketches.select("reading_count", "sensors", F.inline(periods))
        .groupBy("grain", "start_time")
        .agg(
            F.expr("sum(reading_count) AS reading_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sensors)) AS sensor_estimate"),
        )
    )


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active sensors per sliding window, per day and overall."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return estimate_active_sensors(
        write_activity_sketches(readings, create_work_folder(spark, "sensor-activity"))
    )
