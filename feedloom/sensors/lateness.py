"""Watermark impact analysis: find archived readings the sliding-window stream would drop as late.

Readings are assigned to processing-time micro-batches by arrival time. A batch's watermark is the
maximum event time of all earlier batches minus the delay. A reading is dropped from each of its
windows that ends at or before that watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.times import DAY, MINUTE, duration_seconds, period_start
from feedloom.operators.joins import broadcast_if_small
from feedloom.operators.windows import DEFAULT_DELAY, SLIDING, flatten_window
from feedloom.sensors.windows import AVERAGES, clean_readings
from feedloom.sources.tables import read_table
from feedloom.streaming.jobs import DEFAULT_TRIGGER

CANDIDATE_DELAY_MINUTES = (0, 1, 5, 15, 60, 360)

_WINDOWS_PER_READING = SLIDING.length // SLIDING.slide


def with_stream_position(readings: DataFrame, trigger_interval: str) -> DataFrame:
    """Add ``batch`` (micro-batch start) and ``seen`` (max event time of earlier batches).

    Both are epoch seconds. The running maximum scans only one row per batch, or 480 rows per day
    with a three-minute trigger.
    """
    batch_start = period_start(
        F.unix_seconds("arrived_at"), duration_seconds(trigger_interval)
    )
    batched = clean_readings(readings).withColumn("batch", batch_start)
    prior_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    positions = (
        batched.groupBy("batch")
        .agg(F.max("epoch_seconds").alias("latest"))
        .select("batch", F.max("latest").over(prior_batches).alias("seen"))
    )
    return batched.join(broadcast_if_small(positions), "batch", "left")


def find_late_readings(
    readings: DataFrame,
    delay: str = DEFAULT_DELAY,
    trigger_interval: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Return readings dropped from at least one window, with the watermark at their arrival."""
    delay_seconds = duration_seconds(delay)
    with_loss_counts = with_stream_position(readings, trigger_interval).selectExpr(
        "reading_id",
        "sensor_uuid",
        "event_time",
        "timestamp_seconds(batch) AS batch_start",
        f"timestamp_seconds(seen - {delay_seconds}) AS watermark_time",
        f"{_lost_window_count_sql(delay_seconds)} AS windows_lost",
    )
    return with_loss_counts.filter("windows_lost > 0")


def compare_watermark_delays(
    readings: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    trigger_interval: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count readings dropped from none, some or all of their windows for each candidate delay."""
    loss_columns = {
        f"lost_{minutes}": F.expr(_lost_window_count_sql(minutes * MINUTE))
        for minutes in delay_minutes
    }
    outcomes_sql = ", ".join(
        f"""struct(
            {minutes} AS delay_minutes,
            count_if(lost_{minutes} = 0) AS kept_readings,
            count_if(lost_{minutes} NOT IN (0, {_WINDOWS_PER_READING})) AS partly_lost,
            count_if(lost_{minutes} = {_WINDOWS_PER_READING}) AS wholly_lost,
            avg(lost_{minutes}) / {_WINDOWS_PER_READING} AS lost_share)"""
        for minutes in delay_minutes
    )
    with_loss_counts = with_stream_position(readings, trigger_interval).withColumns(
        loss_columns
    )
    return with_loss_counts.selectExpr(f"array({outcomes_sql}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def recompute_late_windows(
    readings: DataFrame,
    delay: str = DEFAULT_DELAY,
    trigger_interval: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Return the streamed mean and corrected aggregates for windows that dropped late readings."""
    watermark = F.expr(f"timestamp_seconds(seen - {duration_seconds(delay)})")
    return flatten_window(
        with_stream_position(readings, trigger_interval)
        .withColumn("window", SLIDING.over("event_time"))
        .withColumn("is_late", (F.col("window.end") <= watermark).eqNullSafe(True))
        .groupBy("sensor_uuid", "window")
        .agg(
            F.expr("count_if(is_late) AS late_count"),
            F.expr("count_if(NOT is_late) AS on_time_count"),
            F.expr("avg(if(is_late, null, ambient_temperature)) AS streamed_temp_avg"),
            *AVERAGES.direct(),
        )
        .filter("late_count > 0")
        .drop("reading_count")
    )


def compute_clock_offsets(readings: DataFrame, max_offset: int = DAY) -> DataFrame:
    """Compute each sensor's median and maximum clock offset (event minus arrival time) in seconds.

    A fast clock advances the watermark and makes all other sensors' readings late; a slow clock
    makes its own readings late. Offsets beyond ``max_offset`` only count as resets. The median is
    exact, computed from a per-sensor offset histogram bounded by about ``2 * max_offset`` rows.
    """
    offset = F.col("epoch_seconds") - F.unix_seconds("arrived_at")
    valid_offset = F.when(F.abs(offset) <= max_offset, offset).alias("ahead")
    by_sensor = Window.partitionBy("sensor_uuid")
    valid_count = F.expr("sum(nvl2(ahead, count, 0))")
    reaches_median = 2 * valid_count.over(
        by_sensor.orderBy("ahead")
    ) >= valid_count.over(by_sensor)
    return (
        clean_readings(readings)
        .groupBy("sensor_uuid", valid_offset)
        .count()
        .withColumn("reaches_half", reaches_median)
        .groupBy("sensor_uuid")
        .agg(
            F.expr("sum(count) AS reading_count"),
            F.expr("sum(nvl2(ahead, 0, count)) AS reset_count"),
            F.expr("min(ahead) FILTER (WHERE reaches_half) AS median_ahead_seconds"),
            F.expr("max(ahead) AS max_ahead_seconds"),
        )
    )


def _lost_window_count_sql(delay_seconds: int) -> str:
    """Build a SQL expression counting a reading's windows that the watermark has closed.

    A reading's first window ends one slide after the start of the slide interval containing it.
    """
    watermark_slide = f"floor((seen - {delay_seconds}) / {SLIDING.slide})"
    slides_behind = f"{watermark_slide} - epoch_seconds DIV {SLIDING.slide}"
    return f"int(least(greatest({slides_behind}, 0), {_WINDOWS_PER_READING}))"


def sensor_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that a 5-minute watermark drops from some windows with a 3-minute trigger."""
    return find_late_readings(read_table(spark, data_dir, "sensor_readings"))


def sensor_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's clock offset to identify sensors that cause late readings."""
    return compute_clock_offsets(read_table(spark, data_dir, "sensor_readings"))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much sensor data each candidate watermark delay would drop."""
    return compare_watermark_delays(read_table(spark, data_dir, "sensor_readings"))


def sensor_late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the windows from which the stream dropped late readings."""
    return recompute_late_windows(read_table(spark, data_dir, "sensor_readings"))
