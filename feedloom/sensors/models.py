"""Models fitted to sensor readings: baselines, trends, site clusters, imputation and forecasts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import finite, is_finite
from feedloom.functions.times import DAY, MINUTE
from feedloom.operators.clipping import sigma_clip
from feedloom.operators.clustering import refine_clusters
from feedloom.operators.joins import broadcast_if_small
from feedloom.operators.linear import (
    fit_least_squares,
    compute_moments,
    squared_mahalanobis,
)
from feedloom.operators.ordering import number_rows
from feedloom.operators.series import OWNED, split_into_blocks
from feedloom.operators.windows import filter_valid_event_times
from feedloom.sensors.series import compute_mean_temperatures
from feedloom.sensors.wire import MEASURES
from feedloom.sources.tables import read_table
from feedloom.workspace import materialize

# Exceeded by 0.1% of normally distributed readings with four measures.
OUTLIER_SCORE = 18.47

DEFAULT_FORECAST_START = datetime(2024, 11, 3, 6, tzinfo=UTC)

_HUMIDITY_FEATURES = ("ambient_temperature", "photosensor", "radiation_level")
_PROFILE_FEATURES = {
    "temp_mean": "ambient_temperature",
    "humidity_mean": "humidity",
    "light_mean": "photosensor",
    "radiation_mean": "radiation_level",
}


def compute_radiation_baselines(readings: DataFrame) -> DataFrame:
    """Compute each sensor's baseline radiation by iterative 3-sigma clipping."""
    valid_readings = _filter_finite(readings, "radiation_level")
    return sigma_clip(valid_readings, "sensor_uuid", "radiation_level").selectExpr(
        "sensor_uuid",
        "mean AS baseline",
        "deviation",
        "kept AS kept_count",
        "discarded AS discarded_count",
        "passes AS rounds",
    )


def fit_drift_trends(
    readings: DataFrame, min_timestamps: int = 20, max_clock_error: int = DAY
) -> DataFrame:
    """Fit a least-squares radiation trend per sensor with at least ``min_timestamps`` distinct times.

    Readings whose event and arrival times differ by more than ``max_clock_error`` are excluded.
    The RMSE comes from a second fit on the residuals, because subtracting explained variance from
    total variance would cause catastrophic cancellation for a steep, linear drift.
    """
    clock_error = F.expr("abs(unix_micros(event_time) - unix_micros(arrived_at))")
    valid_readings = filter_valid_event_times(
        _filter_finite(readings, "radiation_level")
    )
    valid_readings = valid_readings.filter(clock_error <= max_clock_error * 1_000_000)
    trends = valid_readings.groupBy("sensor_uuid").agg(
        F.expr("count(DISTINCT epoch_seconds) AS times"),
        F.expr("max(epoch_seconds) AS now"),
        F.expr("regr_slope(radiation_level, epoch_seconds) AS slope"),
    )
    detrended_stats = (
        valid_readings.join(
            broadcast_if_small(trends.filter(F.col("times") >= min_timestamps)),
            "sensor_uuid",
        )
        .selectExpr(
            "*",
            "now - epoch_seconds AS age",
            "radiation_level + slope * age AS detrended",
        )
        .groupBy("sensor_uuid", "slope")
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr("avg(detrended) AS level_now"),
            F.expr("var_pop(detrended) AS variance"),
            F.expr(
                "regr_slope(detrended, age) * covar_pop(detrended, age) AS explained"
            ),
        )
    )
    return detrended_stats.selectExpr(
        "sensor_uuid",
        "reading_count",
        f"slope * {DAY} AS drift_per_day",
        "level_now",
        "sqrt(greatest(variance - explained, 0)) AS rmse",
    )


def impute_humidity(readings: DataFrame) -> DataFrame:
    """Predict missing humidity values from the other measures with one fleet-wide regression."""
    valid_readings = _filter_finite(readings, *_HUMIDITY_FEATURES)
    model = fit_least_squares(
        _filter_finite(valid_readings, "humidity"), _HUMIDITY_FEATURES, "humidity"
    )
    null_double = F.lit(None).cast("double")
    return valid_readings.filter(finite(F.col("humidity")).isNull()).select(
        "reading_id",
        "sensor_uuid",
        (model.predict() if model else null_double).alias("predicted_humidity"),
        F.lit(model.training_rows if model else 0)
        .cast("bigint")
        .alias("training_rows"),
        (F.lit(model.training_rmse) if model else null_double).alias("training_rmse"),
    )


def find_multivariate_outliers(
    readings: DataFrame, min_score: float = OUTLIER_SCORE
) -> DataFrame:
    """Find readings whose squared Mahalanobis distance from the fleet mean exceeds ``min_score``."""
    valid_readings = _filter_finite(readings, *MEASURES)
    score = squared_mahalanobis(compute_moments(valid_readings, MEASURES)).alias(
        "score"
    )
    return valid_readings.select("reading_id", "sensor_uuid", score).filter(
        F.col("score") > min_score
    )


def cluster_sensor_profiles(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster sensors with k-means on their standardized mean measures.

    Clusters are initialized as equal-sized groups ordered by mean temperature.
    """
    means = [
        F.avg(finite(F.col(measure))).alias(name)
        for name, measure in _PROFILE_FEATURES.items()
    ]
    profiles = (
        readings.groupBy("sensor_uuid")
        .agg(*means)
        .dropna(subset=list(_PROFILE_FEATURES))
    )
    ranked = number_rows(profiles, ["temp_mean", "sensor_uuid"], {"rank": []})
    moments = compute_moments(ranked, list(_PROFILE_FEATURES))
    if moments is None:
        return ranked.drop("rank").withColumn("cluster_no", F.lit(0))

    features = {
        f"{name}_score": score
        for name, score in zip(_PROFILE_FEATURES, moments.standard_scores())
    }
    points = materialize(ranked.withColumns(features), "profiles")
    group_size, remainder = divmod(moments.count, num_clusters)
    initial_cluster = F.expr(
        f"""int(if(rank < {remainder * (group_size + 1)},
                   rank DIV {group_size + 1}, (rank - {remainder}) DIV {max(group_size, 1)}))"""
    )
    cluster_no = refine_clusters(points, list(features), initial_cluster, num_clusters)
    return points.select(
        "sensor_uuid", *_PROFILE_FEATURES, cluster_no.alias("cluster_no")
    )


def forecast_temperature(
    readings: DataFrame,
    forecast_start: datetime = DEFAULT_FORECAST_START,
    period: int = 15 * MINUTE,
    lags: int = 3,
) -> DataFrame:
    """Forecast each period's mean temperature from the preceding ``lags`` consecutive periods.

    One fleet-wide linear model is trained on periods that end by ``forecast_start`` and tested on
    periods that start at or after it. Without training data, the forecast is the previous mean.
    """
    period_means = compute_mean_temperatures(readings, period)
    padded, block_keys = split_into_blocks(
        period_means, ["sensor_uuid"], "at", before=lags * period
    )
    block_window = Window.partitionBy(*block_keys).orderBy("at")
    lag_features = {
        f"lag_{n}": F.lag("temperature", n).over(block_window)
        for n in range(1, lags + 1)
    }
    is_contiguous = F.col("at") - F.lag("at", lags).over(block_window) == lags * period
    examples = materialize(
        padded.withColumns({**lag_features, "unbroken": is_contiguous})
        .filter(f"{OWNED} AND unbroken")
        .select("sensor_uuid", "at", "temperature", *lag_features),
        "examples",
    )
    cutoff = forecast_start.timestamp()
    model = fit_least_squares(
        examples.filter(F.col("at") <= cutoff - period), [*lag_features], "temperature"
    )
    return examples.filter(F.col("at") >= cutoff).select(
        "sensor_uuid",
        F.timestamp_seconds("at").alias("start_time"),
        F.col("temperature").alias("actual"),
        (model.predict() if model else F.col("lag_1")).alias("predicted"),
    )


def _filter_finite(readings: DataFrame, *measures: str) -> DataFrame:
    for measure in measures:
        readings = readings.filter(is_finite(F.col(measure)))
    return readings


def sensor_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline radiation level by iteratively removing outliers."""
    return compute_radiation_baselines(read_table(spark, data_dir, "sensor_readings"))


def sensor_drift_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a radiation trend per sensor to identify probes that need recalibration."""
    return fit_drift_trends(read_table(spark, data_dir, "sensor_readings"))


def humidity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity values by regression on the other three measures."""
    return impute_humidity(read_table(spark, data_dir, "sensor_readings"))


def sensor_multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose combination of the four measures is an outlier for the fleet."""
    return find_multivariate_outliers(read_table(spark, data_dir, "sensor_readings"))


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into four site types by mean temperature, humidity, light and radiation."""
    return cluster_sensor_profiles(read_table(spark, data_dir, "sensor_readings"))


def sensor_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts of each sensor's next 15-minute mean temperature with the actual values."""
    return forecast_temperature(read_table(spark, data_dir, "sensor_readings"))
