"""Tests for event-time window aggregations in batch mode."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace
from statistics import fmean

import pytest

from feedloom.operators.windows import (
    MergeableAggregates,
    TimeWindowSpec,
    aggregate_panes,
    aggregate_windows,
    filter_valid_event_times,
)
from feedloom.schemas import SENSOR_READING
from feedloom.sensors.windows import (
    HOURLY_CONDITIONS,
    aggregate_configured_windows,
    sensor_sliding_windows,
    compute_sliding_averages,
)
from tests.plans import get_physical_plan
from tests.support import NOON, assert_rows_equal, at, create_df, make_reading


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    windows_df = compute_sliding_averages(
        create_df(spark, SENSOR_READING, [make_reading(1, "a", NOON)])
    )
    expected = [
        (at(NOON - offset), at(NOON - offset + 900)) for offset in (0, 300, 600)
    ]
    assert_rows_equal(windows_df.select("start_time", "end_time"), expected)


@pytest.mark.parametrize(
    "windows",
    [TimeWindowSpec(900, 300), TimeWindowSpec(900, 900), TimeWindowSpec(3600, 1500)],
)
def test_window_and_pane_aggregates_match_brute_force(spark, windows):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "a", None]),
            rng.randrange(60) * 150,
            rng.choice([None, 1, 8]),
        )
        for _ in range(150)
    ]
    groups = defaultdict(list)
    for key, timestamp, value in rows:
        for start in range(-3 * windows.slide, 9000, windows.slide):
            if start <= timestamp < start + windows.length:
                groups[key, at(start), at(start + windows.length)].append(value)
    expected = []
    for group_key, values in groups.items():
        non_null_values = [value for value in values if value is not None]
        mean = fmean(non_null_values) if non_null_values else None
        expected.append(
            (*group_key, mean, max(non_null_values, default=None), len(values))
        )

    events_df = filter_valid_event_times(
        create_df(spark, "key string, epoch_seconds bigint, value bigint", rows)
    )
    aggregates = MergeableAggregates(
        mean=("avg", "value"), top=("max", "value"), rows=("count", "*")
    )
    assert_rows_equal(
        aggregate_windows(events_df, ["key"], windows, aggregates.direct()), expected
    )
    assert_rows_equal(
        aggregate_panes(events_df, ["key"], windows, aggregates), expected
    )


@pytest.mark.parametrize(
    "change",
    [
        {"length": "soon"},
        {"slide": "0 minutes"},
        {"slide": "2 hours"},
        {"keys": ["no_such_column"]},
        {"aggregates": {}},
        {"aggregates": {"sensor_uuid": "count(*)"}},
        {"aggregates": {"mean": "avg(humidity"}},
        {"aggregates": {"mean": "avg(no_such_column)"}},
        {"aggregates": {"mean": "humidity"}},
    ],
    ids=str,
)
def test_invalid_window_config_is_rejected_before_execution(spark, change):
    with pytest.raises(ValueError):
        aggregate_configured_windows(
            create_df(spark, SENSOR_READING, []), replace(HOURLY_CONDITIONS, **change)
        )


def test_backfill_prunes_columns_pushes_filters_and_aggregates_before_single_shuffle(
    spark, data_root
):
    plan = get_physical_plan(sensor_sliding_windows(spark, str(data_root / "sf0.001")))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_avg")
    assert "PushedFilters: [IsNotNull(epoch_seconds), GreaterThanOrEqual" in plan
    assert "photosensor" not in plan
