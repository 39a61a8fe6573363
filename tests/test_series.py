"""Tests for temperature series: consistent results and low shuffle volume at any sensor rate."""

from __future__ import annotations

import random

import pytest

from feedloom.operators.joins import MAX_HOT_KEYS
from feedloom.operators.series import repartition_blocks, with_trailing_moments
from feedloom.plans.equivalents import get_equivalent_sql
from feedloom.sensors import series
from feedloom.workspace import materialize
from tests.plans import count_shuffled_rows
from tests.support import (
    NOON,
    assert_rows_equal,
    at,
    overridden,
    make_reading,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

MIDNIGHT = NOON + 12 * 3600

# Fraction of a regularly sampled series that each report replicates into an adjacent block.
PADDING = {
    series.sensor_temperature_spikes: 1 / 2,
    series.sensor_time_weighted_means: 1 / 96,
    series.sensor_resample_fill: 1 / 24,
}
REPORTS = list(PADDING)


def readings(rows: list[tuple]) -> list[dict]:
    return [
        make_reading(n, *key, ambient_temperature=value)
        for n, (*key, value) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def mixed_dir(spark, tmp_path_factory) -> str:
    """Write readings for low-volume sensors, high-volume sensors and ones that switch at midnight."""
    rng, rows = random.Random(1), []
    burst_sizes = {
        "calm": (1, 1),
        "busy": (6, 6),
        "waking": (1, 6),
        "": (6, 1),
        None: (1, 6),
    }
    for sensor, sizes in burst_sizes.items():
        second = MIDNIGHT - 5 * 3600
        while second < MIDNIGHT + 5 * 3600:
            for _ in range(sizes[second >= MIDNIGHT] + (rng.random() < 0.2)):
                value = rng.choice([rng.gauss(20, 1)] * 60 + [85.0, -40.0])
                rows.append((sensor, second, value))
            second += rng.choice([1, 29, 60, 60] * 60 + [900, 901, 3600, 3601])
    # Synthetic bad rows: missing or invalid temperatures and timestamps, duplicate and null IDs.
    rows += [("calm", MIDNIGHT, value) for value in (None, float("nan"), float("inf"))]
    rows += [("calm", second, 20.0) for second in (None, -1, 0)]
    bad_id_rows = [
        make_reading(reading_id, sensor, MIDNIGHT, ambient_temperature=500.0)
        for sensor in burst_sizes
        for reading_id in (7, 7, None)
    ]
    return write_tables(
        tmp_path_factory.mktemp("mixed"), sensor_readings=readings(rows) + bad_id_rows
    )


@pytest.fixture
def shuffles_per_reading(spark, tmp_path, monkeypatch):
    """Return a function that measures shuffled rows per reading across all steps of a report.

    Auto-broadcast is disabled so that the small test tables do not hide shuffles.
    """
    counts = []

    def materialize_spy(df, purpose: str):
        counts.append(count_shuffled_rows(df))
        return materialize(df, purpose)

    def measure_shuffles(report, rows: list[tuple]) -> float:
        data_dir = write_tables(tmp_path, sensor_readings=readings(rows))
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            counts.append(count_shuffled_rows(report(spark, data_dir)))
        return sum(counts) / len(rows)

    monkeypatch.setattr(series, "materialize", materialize_spy)
    return measure_shuffles


@pytest.mark.parametrize("buckets", [1, 7, MAX_HOT_KEYS])
@pytest.mark.parametrize("report", REPORTS)
def test_reports_match_sql_across_low_and_high_volume_days(
    spark, mixed_dir, monkeypatch, report, buckets
):
    monkeypatch.setattr(series, "MAX_HOT_KEYS", buckets)
    expected = run_sql(mixed_dir, get_equivalent_sql(report))
    if report is series.sensor_temperature_spikes:
        # Readings with a null sensor ID are never reported as spikes.
        expected = expected.filter(expected["sensor_uuid"].is_valid())
    assert {"calm", "busy", "waking", ""} <= set(expected["sensor_uuid"].to_pylist())
    assert_rows_equal(report(spark, mixed_dir), collect_sorted_rows(expected))


@pytest.mark.parametrize("report", REPORTS)
def test_low_volume_readings_are_shuffled_once_plus_padding(
    shuffles_per_reading, report
):
    rows = [
        (sensor, NOON + 60 * n, 20.0 + n % 3) for sensor in "ab" for n in range(1440)
    ]
    assert shuffles_per_reading(report, rows) == pytest.approx(
        1 + PADDING[report], abs=0.01
    )


@pytest.mark.parametrize(
    "report", [series.sensor_time_weighted_means, series.sensor_resample_fill]
)
def test_bursts_are_pre_aggregated_before_shuffle(shuffles_per_reading, report):
    bursts = [
        (sensor, NOON + 60 * n, 20.0 + n) for sensor in ("a", None) for n in range(10)
    ]
    assert shuffles_per_reading(report, bursts * 100) < 0.05


@pytest.mark.parametrize(("earlier", "later"), [(1, 1), (1, 100), (100, 1)])
def test_resample_interpolates_per_second_means_across_midnight(
    spark, tmp_path, earlier, later
):
    rows = [(None, MIDNIGHT - 300, 5.0), (None, MIDNIGHT - 300, 15.0)] * earlier
    rows += [(None, MIDNIGHT + 300, 20.0), (None, MIDNIGHT + 300, 40.0)] * later
    data_dir = write_tables(tmp_path, sensor_readings=readings(rows))
    grid_points = [(-300, 10.0, 0), (0, 20.0, 600), (300, 30.0, 0)]
    expected = [(None, at(MIDNIGHT + offset), *rest) for offset, *rest in grid_points]
    assert_rows_equal(series.sensor_resample_fill(spark, data_dir), expected)


@pytest.mark.parametrize("report", REPORTS)
def test_hot_key_detection_does_not_shuffle_a_row_per_sensor(
    shuffles_per_reading, monkeypatch, report
):
    monkeypatch.setattr(series, "MAX_HOT_KEYS", 10)
    rows = [(f"probe-{n}", NOON, 20.0) for n in range(2000)]
    assert shuffles_per_reading(report, rows) < 1.01


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_repartition_blocks_doubles_configured_partition_count(spark, setting):
    with overridden(spark, {f"spark.sql.{setting}": "7"}):
        assert repartition_blocks(spark.range(9), ["id"]).rdd.getNumPartitions() == 14


def test_trailing_moments_are_computed_once_per_timestamp(spark, tmp_path, monkeypatch):
    row_counts = []

    def trailing_moments_spy(points_df, *args):
        row_counts.append(points_df.count())
        return with_trailing_moments(points_df, *args)

    monkeypatch.setattr(series, "with_trailing_moments", trailing_moments_spy)
    rows = [("a", NOON + n, 20.0 + n % 3) for n in range(10)] + [
        ("a", NOON + 10, 90.0)
    ] * 500
    data_dir = write_tables(tmp_path, sensor_readings=readings(rows))
    assert series.sensor_temperature_spikes(spark, data_dir).count() == 500
    assert row_counts == [11]


@pytest.mark.parametrize(
    "now", [MIDNIGHT - 1, MIDNIGHT, MIDNIGHT + 3599, MIDNIGHT + 3600]
)
def test_trailing_window_spans_one_hour_and_excludes_current_second(
    spark, tmp_path, now
):
    rows = [
        ("a", now, 90.0),
        ("a", now, 20.0),
        ("a", now, -50.0),
        ("a", now - 3601, 1e6),
    ]
    rows += [("a", now - 3600, 19.0), ("a", now - 1, 21.0)] * 5
    data_dir = write_tables(tmp_path, sensor_readings=readings(rows))
    actual_df = series.sensor_temperature_spikes(spark, data_dir)
    expected = [(0, 10, 20.0), (2, 10, 20.0)]
    assert_rows_equal(
        actual_df.select("reading_id", "history_count", "history_mean"), expected
    )
