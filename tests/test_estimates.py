"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedloom.market.flow import bid_price_quantiles_approx, heavy_symbols_approx
from feedloom.schemas import SENSOR_READING
from feedloom.sensors import fleet
from feedloom.sinks.files import read_batches
from tests.support import (
    NOON,
    at,
    create_df,
    has_event_time,
    is_finite,
    make_reading,
    collect_sorted_rows,
    stored_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write one hour of data with too many sensors, symbols and prices for a sketch to be exact."""
    rng = random.Random(1)
    symbols = ["early"] * 900 + ["small"] * 449 + ["hot"] * 30_000
    symbols += [f"S{n // 4}" for n in range(90_000 - len(symbols))]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        sensor_readings=[
            make_reading(n, f"s{n // 2}", NOON + n % 3600) for n in range(90_000)
        ],
        market_orders=[
            (n, symbol, "limit", rng.lognormvariate(4, 1), 1, NOON + n % 3600)
            for n, symbol in enumerate(symbols)
        ],
    )


@pytest.fixture(params=["crowded_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def iter_hourly_orders(data_dir: str):
    for row in filter(has_event_time, stored_rows(data_dir, "market_orders")):
        if row["symbol"] is not None:
            yield at(row["epoch_seconds"] // 3600 * 3600), row["symbol"], row[
                "bid_price"
            ]


def test_active_sensor_estimates_are_within_error_bounds(spark, tables):
    sensors_by_period = defaultdict(list)
    for row in filter(has_event_time, stored_rows(tables, "sensor_readings")):
        epoch_seconds = row["epoch_seconds"]
        windows = [
            ("window", at(epoch_seconds // 300 * 300 - offset))
            for offset in (0, 300, 600)
        ]
        for period in [
            *windows,
            ("day", at(epoch_seconds // 86400 * 86400)),
            ("all", None),
        ]:
            sensors_by_period[period].append(row["sensor_uuid"])
    actual = collect_sorted_rows(fleet.active_sensors_approx(spark, tables))
    assert Counter(row[:2] for row in actual) == Counter(sensors_by_period.keys())
    for grain, start, reading_count, estimate in actual:
        exact_count = len(set(sensors_by_period[grain, start]))
        assert reading_count == len(sensors_by_period[grain, start])
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_merges_sketches_from_separate_batches(spark, tmp_path):
    for sensors in ("abc", "bcd"):
        readings_df = create_df(
            spark, SENSOR_READING, [make_reading(0, sensor, NOON) for sensor in sensors]
        )
        schema = fleet.write_activity_sketches(readings_df, str(tmp_path)).schema
    estimates_df = fleet.estimate_active_sensors(
        read_batches(spark, str(tmp_path), schema)
    )
    assert collect_sorted_rows(estimates_df.filter("grain = 'all'")) == [
        ("all", None, 6, 4)
    ]


def test_bid_quantiles_are_within_error_bounds(spark, tables):
    prices_by_group = defaultdict(list)
    for hour, symbol, price in iter_hourly_orders(tables):
        if is_finite(price):
            prices_by_group[symbol, hour].append(price)
    actual = collect_sorted_rows(bid_price_quantiles_approx(spark, tables))
    assert Counter(row[:2] for row in actual) == Counter(prices_by_group.keys())
    for symbol, hour, count, *estimates in actual:
        prices = np.array(prices_by_group[symbol, hour])
        assert count == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in prices
            assert (
                np.mean(prices < estimate) - 0.01
                <= quantile
                <= np.mean(prices <= estimate) + 0.01
            )


def test_heavy_hitter_symbols_are_within_error_bounds(spark, tables):
    exact_counts = Counter(
        (hour, symbol) for hour, symbol, _ in iter_hourly_orders(tables)
    )
    hourly_totals = Counter(hour for hour, _ in exact_counts.elements())
    actual = collect_sorted_rows(heavy_symbols_approx(spark, tables))
    actual_keys = {row[:2] for row in actual}
    assert len(actual_keys) == len(actual)
    assert actual_keys >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * hourly_totals[key[0]]
    }
    for hour, symbol, estimate, total in actual:
        assert total == hourly_totals[hour]
        assert (
            exact_counts[hour, symbol]
            >= 0.005 * total
            >= abs(estimate - exact_counts[hour, symbol])
        )
