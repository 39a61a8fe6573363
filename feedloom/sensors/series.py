"""Per-sensor temperature time series: time weighting, resampling, smoothing and fault detection.

Only readings with an event time and a finite temperature are used. High-frequency readings are
pre-aggregated to one point per second or period before any order-dependent operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import is_finite
from feedloom.functions.times import DAY, HOUR, MINUTE, period_start, utc_day
from feedloom.operators.joins import MAX_HOT_KEYS, ROWS_PER_SALT, salted_left_join
from feedloom.operators.runs import find_constant_runs
from feedloom.operators.series import (
    BLOCK,
    split_into_blocks,
    repartition_blocks,
    with_trailing_moments,
)
from feedloom.operators.smoothing import smooth
from feedloom.operators.windows import filter_valid_event_times
from feedloom.sources.tables import read_table
from feedloom.workspace import materialize

_SENSOR_SECOND_KEYS = ["sensor_uuid", "epoch_seconds"]
_WINDOWS_PER_BLOCK = 96


def filter_valid_temperatures(readings: DataFrame) -> DataFrame:
    """Return readings that have an event time and a finite temperature."""
    return filter_valid_event_times(readings).filter(
        is_finite(F.col("ambient_temperature"))
    )


def compute_mean_temperatures(readings: DataFrame, period: int = 1) -> DataFrame:
    """Compute mean ``temperature`` per sensor and ``period``-second interval starting at ``at``."""
    interval_start = period_start(F.col("epoch_seconds"), period).alias("at")
    mean = F.expr("avg(ambient_temperature) AS temperature")
    return (
        filter_valid_temperatures(readings)
        .groupBy("sensor_uuid", interval_start)
        .agg(mean)
    )


def _bucket() -> Column:
    """Hash each reading by sensor and day into one of a fixed number of buckets."""
    sensor_day_hash = F.xxhash64("sensor_uuid", utc_day(F.col("epoch_seconds")))
    return F.pmod(sensor_day_hash, F.lit(MAX_HOT_KEYS)).alias("_bucket")


def _find_hot_buckets(readings: DataFrame) -> DataFrame:
    """Find the buckets worth pre-aggregating to one row per sensor and second.

    Pre-aggregation adds a shuffle, which pays off if it halves the row count. The estimate affects
    only performance, not results, and computing it per bucket bounds its size for any fleet.
    """
    distinct_seconds = F.approx_count_distinct(
        F.xxhash64(*_SENSOR_SECOND_KEYS), rsd=0.2
    ).alias("seconds")
    bucket_sizes = readings.groupBy(_bucket()).agg(
        F.expr("count(*) AS count"), distinct_seconds
    )
    return bucket_sizes.filter("count > 2 * seconds").select("_bucket")


def _split_by_hot_buckets(
    readings: DataFrame, hot_buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split readings into ``(cold, hot)`` by whether their sensor and day hash to a hot bucket."""
    bucketed = readings.select("*", _bucket())
    broadcast_buckets = F.broadcast(hot_buckets)
    cold, hot = (
        bucketed.join(broadcast_buckets, "_bucket", how).drop("_bucket")
        for how in ("anti", "semi")
    )
    return cold, hot


def _build_temperature_blocks(
    readings: DataFrame, before: int = 0, after: int = 0, span: int = DAY
) -> tuple[DataFrame, list[str]]:
    """Return per-second mean ``temperature`` in blocks from ``split_into_blocks``, and their keys.

    ``next_at`` is the next timestamp in the block. Readings in cold buckets are averaged within
    their sorted block, so they are shuffled only once.
    """
    valid_readings = filter_valid_temperatures(readings)
    cold, hot = _split_by_hot_buckets(valid_readings, _find_hot_buckets(valid_readings))
    temperatures = cold.selectExpr(
        "sensor_uuid", "epoch_seconds AS at", "ambient_temperature AS temperature"
    ).unionByName(compute_mean_temperatures(hot))
    padded, block_keys = split_into_blocks(
        temperatures, ["sensor_uuid"], "at", before, after, span
    )
    block_window = Window.partitionBy(*block_keys).orderBy("at")
    same_second = block_window.rangeBetween(Window.currentRow, Window.currentRow)
    averaged = repartition_blocks(padded, block_keys).withColumns(
        {
            "temperature": F.avg("temperature").over(same_second),
            "next_at": F.lead("at").over(block_window),
        }
    )
    return averaged.filter("next_at IS DISTINCT FROM at"), block_keys


def compute_time_weighted_means(
    readings: DataFrame, length: int = 15 * MINUTE
) -> DataFrame:
    """Compute time-weighted window means, so that bursts of readings do not bias the result.

    Each value is carried forward until the sensor's next reading, for at most one window length.
    It can therefore extend into the next window but no further.
    """
    span = length * _WINDOWS_PER_BLOCK
    points, block_keys = _build_temperature_blocks(readings, before=length, span=span)
    return (
        points.withColumn("until", F.least("next_at", F.col("at") + length))
        .withColumn(
            "start",
            F.expr(f"explode(sequence(at - at % {length}, until - 1, {length}))"),
        )
        .filter(f"start DIV {span} = {BLOCK}")
        .withColumn(
            "held", F.expr(f"least(until, start + {length}) - greatest(at, start)")
        )
        .groupBy(*block_keys, F.timestamp_seconds("start").alias("start_time"))
        .agg(
            F.expr("sum(held) AS covered_seconds"),
            F.expr("sum(held * temperature) / sum(held) AS temp_avg"),
        )
        .drop(BLOCK)
    )


def resample(
    readings: DataFrame, step: int = 5 * MINUTE, max_gap: int = HOUR
) -> DataFrame:
    """Resample temperatures every ``step`` seconds, interpolating gaps of up to ``max_gap``."""
    points, block_keys = _build_temperature_blocks(readings, after=max_gap, span=DAY)
    # Compute block ownership after the shuffle to avoid shuffling an extra flag column.
    is_owned = f"at DIV {DAY} = {BLOCK}"
    block_window = Window.partitionBy(*block_keys).orderBy("at")
    segments = points.withColumns(
        {
            "gap": F.col("next_at") - F.col("at"),
            "rise": F.lead("temperature").over(block_window) - F.col("temperature"),
            "first": F.expr(f"at + pmod(-at, {step})"),
        }
    )
    return (
        segments.withColumn("last", F.expr(f"if(gap <= {max_gap}, at + gap - 1, at)"))
        .filter(f"{is_owned} AND first <= last")
        .withColumn("grid", F.expr(f"explode(sequence(first, last, {step}))"))
        .selectExpr(
            "sensor_uuid",
            "timestamp_seconds(grid) AS grid_time",
            "if(grid = at, temperature, temperature + rise * (grid - at) / gap) AS temperature",
            "if(grid = at, 0, gap) AS gap_seconds",
        )
    )


def find_temperature_spikes(
    readings: DataFrame,
    lookback: int = HOUR,
    min_score: float = 4.0,
    min_history_count: int = 10,
    min_stddev: float = 0.05,
) -> DataFrame:
    """Find readings whose absolute z-score over the sensor's ``lookback`` exceeds ``min_score``.

    Trailing statistics are computed per reading in cold buckets and per second in hot buckets.
    Only a few seconds are joined back to the hot readings: those whose minimum or maximum
    temperature is an outlier, and those with enough rows to require salting in the join.
    """

    def z_score(temperature_sql: str) -> Column:
        return F.expr(
            f"try_divide({temperature_sql} - history_mean, history_deviation)"
        )

    valid_readings = filter_valid_temperatures(readings)
    # Readings without a sensor ID have no history to compare against.
    identified = valid_readings.filter(F.isnotnull("sensor_uuid"))
    cold, hot = _split_by_hot_buckets(
        identified, materialize(_find_hot_buckets(identified), "busy-buckets")
    )
    per_reading_stats = cold.selectExpr(
        *_SENSOR_SECOND_KEYS,
        "reading_id",
        "1L AS count",
        "ambient_temperature AS mean",
        "0D AS squares",
    )
    per_second_stats = hot.groupBy(*_SENSOR_SECOND_KEYS).agg(
        F.expr("count(*) AS count"),
        F.expr("avg(ambient_temperature) AS mean"),
        F.expr("var_pop(ambient_temperature) * count(*) AS squares"),
        F.expr("min(ambient_temperature) AS low"),
        F.expr("max(ambient_temperature) AS high"),
    )
    points = per_reading_stats.unionByName(per_second_stats, allowMissingColumns=True)
    moment_columns = ["history_count", "history_mean", "history_deviation"]
    has_history = F.expr(
        f"history_count >= {min_history_count} AND history_deviation >= {min_stddev!r}D"
    )
    is_outlier = (z_score("nvl(low, mean)") < -min_score) | (
        z_score("nvl(high, mean)") > min_score
    )
    candidates = materialize(
        with_trailing_moments(points, ["sensor_uuid"], "epoch_seconds", lookback)
        .filter((has_history & is_outlier) | (F.col("count") > ROWS_PER_SALT))
        .selectExpr(
            *_SENSOR_SECOND_KEYS,
            "reading_id",
            "count",
            "mean",
            *moment_columns,
            "low IS NULL AS is_calm",
        ),
        "suspects",
    )
    scoring_columns = [
        *_SENSOR_SECOND_KEYS,
        "reading_id",
        "ambient_temperature",
        *moment_columns,
    ]
    cold_candidates = candidates.filter("is_calm").withColumnRenamed(
        "mean", "ambient_temperature"
    )
    hot_candidates = candidates.filter("NOT is_calm").select(
        *_SENSOR_SECOND_KEYS, "count", *moment_columns
    )
    joined = salted_left_join(
        hot,
        hot_candidates,
        _SENSOR_SECOND_KEYS,
        key_counts=hot_candidates,
        row_id="reading_id",
    )
    return (
        cold_candidates.select(*scoring_columns)
        .unionByName(joined.select(*scoring_columns))
        .withColumn("event_time", F.timestamp_seconds("epoch_seconds"))
        .withColumn("score", z_score("ambient_temperature"))
        .filter(has_history & ~F.isnan("score") & (F.abs("score") > min_score))
        .select(
            "reading_id",
            "sensor_uuid",
            "event_time",
            "ambient_temperature",
            *moment_columns,
            "score",
        )
    )


def find_stuck_runs(
    readings: DataFrame, min_timestamps: int = 5, min_duration: int = 10 * MINUTE
) -> DataFrame:
    """Find runs of constant temperature.

    A run must span at least ``min_timestamps`` distinct times and ``min_duration`` seconds.
    """
    series_columns = (
        "sensor_uuid",
        "epoch_seconds",
        "reading_id",
        "ambient_temperature",
    )
    runs = find_constant_runs(
        filter_valid_temperatures(readings), *series_columns, min_timestamps
    )
    return runs.filter(f"last_at - first_at >= {min_duration}").selectExpr(
        "first_id AS first_reading_id",
        "sensor_uuid",
        "timestamp_seconds(first_at) AS first_time",
        "timestamp_seconds(last_at) AS last_time",
        "ambient_temperature",
        "rows AS reading_count",
    )


def smooth_temperatures(
    readings: DataFrame,
    period: int = 5 * MINUTE,
    gain: float = 0.3,
    max_residual: float = 2.0,
    max_gap: int = HOUR,
) -> DataFrame:
    """Smooth the period means, limiting the effect of a spike to ``gain * max_residual``."""
    period_means = compute_mean_temperatures(readings, period)
    return smooth(
        period_means, "sensor_uuid", "at", "temperature", gain, max_residual, max_gap
    ).selectExpr(
        "sensor_uuid",
        "timestamp_seconds(at) AS start_time",
        "temperature AS temp_avg",
        "smoothed",
    )


def sensor_time_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean temperature per sensor and 15-minute window."""
    return compute_time_weighted_means(read_table(spark, data_dir, "sensor_readings"))


def sensor_resample_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to a 5-minute grid, interpolating gaps of up to an hour."""
    return resample(read_table(spark, data_dir, "sensor_readings"))


def sensor_temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to the same sensor's readings in the previous hour."""
    return find_temperature_spikes(read_table(spark, data_dir, "sensor_readings"))


def sensor_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical temperatures per sensor, which indicate a stuck probe."""
    return find_stuck_runs(read_table(spark, data_dir, "sensor_readings"))


def sensor_smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively smooth each sensor's 5-minute means, resetting after outages."""
    return smooth_temperatures(read_table(spark, data_dir, "sensor_readings"))
