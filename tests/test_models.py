"""Tests for the ML models, using NumPy reference implementations and a time-based holdout set."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from feedloom.schemas import SENSOR_READING
from feedloom.sensors import models
from feedloom.sensors.wire import MEASURES
from tests.support import (
    NOON,
    assert_rows_equal,
    at,
    create_df,
    has_event_time,
    is_finite,
    make_reading,
    collect_sorted_rows,
    stored_rows,
)

FORECAST_START_SECONDS = models.DEFAULT_FORECAST_START.timestamp()


def load_finite_readings(data_dir: str, *measures: str) -> list[dict]:
    rows = stored_rows(data_dir, "sensor_readings")
    return [row for row in rows if all(is_finite(row[name]) for name in measures)]


def to_matrix(rows: list[dict], columns) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows])


def fit_least_squares(features: np.ndarray, target: np.ndarray):
    weights = np.linalg.lstsq(np.insert(features, 0, 1, axis=1), target)[0]
    return lambda rows: weights[0] + rows @ weights[1:]


def rmse(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(errors**2)))


def test_humidity_imputation_matches_least_squares_fit(spark, data_dir):
    feature_cols = ("ambient_temperature", "photosensor", "radiation_level")
    training = load_finite_readings(data_dir, *MEASURES)
    missing = [
        row
        for row in load_finite_readings(data_dir, *feature_cols)
        if not is_finite(row["humidity"])
    ]
    features = to_matrix(training, feature_cols)
    target = to_matrix(training, ["humidity"])[:, 0]
    predict = fit_least_squares(features, target)
    fit_metrics = (len(training), rmse(predict(features) - target))
    expected = [
        (row["reading_id"], row["sensor_uuid"], predicted, *fit_metrics)
        for row, predicted in zip(missing, predict(to_matrix(missing, feature_cols)))
    ]
    assert_rows_equal(models.humidity_regression(spark, data_dir), expected)


def test_outliers_exceed_mahalanobis_distance_threshold(spark, data_dir):
    rows = load_finite_readings(data_dir, *MEASURES)
    values = to_matrix(rows, MEASURES)
    scaled = (values - values.mean(axis=0)) / values.std(axis=0)
    scores = (scaled @ np.linalg.inv(np.cov(scaled.T)) * scaled).sum(axis=1)
    expected = [
        (r["reading_id"], r["sensor_uuid"], s)
        for r, s in zip(rows, scores)
        if s > 18.47
    ]
    assert expected
    assert_rows_equal(models.sensor_multivariate_outliers(spark, data_dir), expected)


@pytest.mark.parametrize(
    "humidity", [lambda _: 60.1, lambda values: 0.3 * values.sum()]
)
def test_singular_covariance_yields_no_outliers(spark, humidity):
    independent_cols = ("photosensor", "radiation_level", "ambient_temperature")
    rows = [
        make_reading(
            reading_id,
            "a",
            NOON,
            humidity=humidity(values),
            **dict(zip(independent_cols, values)),
        )
        for reading_id, values in enumerate(
            np.random.default_rng(1).standard_cauchy((300, 3))
        )
    ]
    assert (
        collect_sorted_rows(
            models.find_multivariate_outliers(create_df(spark, SENSOR_READING, rows))
        )
        == []
    )


def test_clustering_converges_and_is_no_worse_than_temperature_quartiles(
    spark, data_dir
):
    measures = ("ambient_temperature", "humidity", "photosensor", "radiation_level")
    values = defaultdict(lambda: {name: [] for name in measures})
    for name in measures:
        for row in load_finite_readings(data_dir, name):
            values[row["sensor_uuid"]][name].append(row[name])
    profiles = [
        (key, *map(np.mean, v.values())) for key, v in values.items() if all(v.values())
    ]
    actual = models.sensor_profile_clusters(spark, data_dir).toArrow()
    assert_rows_equal(actual.drop_columns("cluster_no"), profiles)

    rows = sorted(collect_sorted_rows(actual), key=lambda row: (row[1], row[0]))
    means = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    clusters = [points[labels == label] for label in range(4)]
    distances = np.array(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.98

    def compute_inertia(groups) -> float:
        return sum(len(group) * group.var(axis=0).sum() for group in groups)

    assert (
        compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4)) + 1e-9
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_duplicate_profiles_do_not_cause_avoidable_empty_clusters(spark, distinct):
    temperatures = [0.0] * 30 + [float(value) for value in range(distinct)]
    rows = [
        make_reading(n, f"s{n}", NOON, ambient_temperature=value)
        for n, value in enumerate(temperatures)
    ]
    actual = collect_sorted_rows(
        models.cluster_sensor_profiles(create_df(spark, SENSOR_READING, rows))
    )
    assert len(actual) == len(rows)
    clusters = {row[5] for row in actual}
    assert len({(row[1], row[5]) for row in actual}) == len(clusters) >= distinct


def test_forecast_matches_linear_baseline_on_holdout_set(spark, data_dir):
    periods = defaultdict(list)
    for row in filter(
        has_event_time, load_finite_readings(data_dir, "ambient_temperature")
    ):
        start = row["epoch_seconds"] // 900 * 900
        periods[row["sensor_uuid"], start].append(row["ambient_temperature"])
    training, holdout = [], {}
    for sensor, start in sorted(periods):
        window = [(sensor, start - lag * 900) for lag in range(4)]
        if all(period in periods for period in window):
            example = [np.mean(periods[period]) for period in window]
            if start < FORECAST_START_SECONDS:
                training.append(example)
            else:
                holdout[sensor, at(start)] = example

    forecast = models.sensor_temperature_forecast(spark, data_dir).toArrow()
    assert_rows_equal(
        forecast.drop_columns("predicted"),
        [(*key, row[0]) for key, row in holdout.items()],
    )
    train_set = np.array(training)
    test_set = np.array(list(holdout.values()))
    baseline = rmse(
        fit_least_squares(train_set[:, 1:], train_set[:, 0])(test_set[:, 1:])
        - test_set[:, 0]
    )
    assert (
        rmse(forecast["predicted"].to_numpy() - forecast["actual"].to_numpy())
        <= baseline * 1.0001
    )


def test_forecast_has_no_target_leakage(spark):
    def forecast(actual: float) -> float:
        temperatures = [*np.random.default_rng(2).normal(20, 2, 40), actual]
        rows = [
            make_reading(
                n,
                "a",
                int(FORECAST_START_SECONDS) + (n - 40) * 900,
                ambient_temperature=value,
            )
            for n, value in enumerate(temperatures)
        ]
        return (
            models.forecast_temperature(create_df(spark, SENSOR_READING, rows))
            .first()
            .predicted
        )

    assert forecast(20.0) == pytest.approx(forecast(5000.0))


@pytest.mark.parametrize(("slope", "span"), [(0.01, 3_000), (0.25, 3_000), (1, 86_400)])
def test_linear_drift_fits_with_zero_residual(spark, slope, span):
    offsets = np.random.default_rng(3).integers(0, span, (24, 40)).tolist()
    rows = [
        make_reading(
            0, f"s{sensor_index}", NOON + offset, radiation_level=200 + offset * slope
        )
        for sensor_index, sensor_offsets in enumerate(offsets)
        for offset in sensor_offsets
    ]
    trends = models.fit_drift_trends(create_df(spark, SENSOR_READING, rows)).collect()
    assert [trend.drift_per_day for trend in trends] == pytest.approx(
        [slope * 86_400] * 24
    )
    assert max(trend.rmse for trend in trends) < 1e-9


def test_models_handle_values_that_overflow_when_squared(spark):
    temperatures = [*np.random.default_rng(4).normal(20, 2, 41)]
    temperatures[5] = 1e200
    rows = [
        make_reading(
            n,
            "a",
            int(FORECAST_START_SECONDS) + (n - 40) * 900,
            ambient_temperature=value,
            humidity=3 * value,
        )
        for n, value in enumerate(temperatures)
    ]
    missing_humidity_row = make_reading(
        99, "b", NOON, ambient_temperature=2e200, humidity=None
    )
    readings_df = create_df(spark, SENSOR_READING, [*rows, missing_humidity_row])
    assert np.isfinite(models.forecast_temperature(readings_df).first().predicted)
    assert models.impute_humidity(
        readings_df
    ).first().predicted_humidity == pytest.approx(6e200)
