"""Boundary tests for the reports, with rows on both sides and hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from feedloom.plans.catalog import QUERIES
from tests.support import (
    NOON,
    assert_rows_equal,
    at,
    order_message,
    make_reading,
    records,
    write_tables,
)

MIDNIGHT = NOON + 12 * 3600


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a named query on the given tables and checks the listed columns."""

    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], **tables: list
    ) -> None:
        result_df = QUERIES[query_name](spark, write_tables(tmp_path, **tables))
        assert_rows_equal(result_df.select(*columns.split()), expected)

    return assert_query_result


def order(order_id: int, offset: int, symbol: str = "A", **overrides: object) -> dict:
    defaults = {
        "trade_type": "limit",
        "bid_price": 10.0,
        "order_quantity": 1,
        "arrived_at": at(NOON),
    }
    return (
        {"order_id": order_id, "symbol": symbol, "epoch_seconds": NOON + offset}
        | defaults
        | overrides
    )


def make_temperature_readings(
    *samples: tuple[int, float], sensor: str = "a"
) -> list[dict]:
    return [
        make_reading(n, sensor, NOON + s, ambient_temperature=t)
        for n, (s, t) in enumerate(samples)
    ]


def closes(*prices: float) -> list[tuple]:
    return [
        (day, f"2024-10-{day:02}", "A", price) for day, price in enumerate(prices, 1)
    ]


def record(
    offset: int, seconds: float, payload: str | None = "x", **columns: object
) -> dict:
    return records([payload], offset, arrived_at=at(seconds), **columns)[0]


def test_price_bar_excludes_end_time_and_breaks_ties_by_order_id(check):
    orders = [
        order(2, 0, bid_price=5.0),
        order(1, 0, bid_price=7.0),
        order(5, 9, order_quantity=0),
    ]
    orders += [order(3, 299, bid_price=2.0, order_quantity=2), order(4, 300)]
    columns = (
        "start_time open_price high_price low_price close_price volume weighted_price"
    )
    expected = [(at(NOON), 7, 7, 2, 2, 4, 4), (at(NOON + 300), 10, 10, 10, 10, 1, 10)]
    check("market_price_bars", columns, expected, market_orders=orders)


def test_top_symbols_breaks_tenth_rank_tie_by_ascending_symbol(check):
    orders = [
        order(n, 0, symbol, order_quantity=2) for n, symbol in enumerate("abcdefghi")
    ]
    orders += [order(20, 0, "z"), order(21, 0, "Z")]
    rankings = [(n, symbol, 0.1) for n, symbol in enumerate("abcdefghi", 1)] + [
        (10, "Z", 0.05)
    ]
    check(
        "market_top_symbols",
        "place symbol volume_share",
        rankings * 3,
        market_orders=orders,
    )


def test_top_symbols_preserves_rank_when_volume_overflows_int64(check):
    orders = [
        order(n, 0, symbol, order_quantity=2**62) for n, symbol in enumerate("ABB")
    ]
    expected = [(1, "B", None, 2 / 3), (2, "A", 2**62, 1 / 3)] * 3
    check(
        "market_top_symbols",
        "place symbol volume volume_share",
        expected,
        market_orders=orders,
    )


def test_trade_types_ignore_only_case_and_surrounding_spaces(check):
    trade_types = [" LIMIT ", "Fill or Kill", "fill  or kill", "", None]
    orders = [
        order(n, 3599, trade_type=value) for n, value in enumerate(trade_types)
    ] + [order(9, 3600)]
    columns = "hour_start limit_count fill_or_kill_count other_count"
    expected = [(at(NOON), 1, 1, 3), (at(NOON + 3600), 1, 0, 0)]
    check("market_trade_type_mix", columns, expected, market_orders=orders)


def test_surge_requires_five_orders_and_more_than_four_times_the_mean(check):
    cases = {
        "even": (5, 15, -3600),
        "over": (5, 14, -1),
        "few": (4, 0, 0),
        "old": (5, 15, -3601),
    }
    orders = []
    for symbol, (current_count, prior_count, offset) in cases.items():
        prior_offsets = [offset, *(-300 * (2 + n % 7) for n in range(prior_count - 1))][
            :prior_count
        ]
        orders += [
            order(0, second, symbol) for second in [0] * current_count + prior_offsets
        ]
    expected = [("old", 5, 14), ("over", 5, 14)]
    columns = "symbol order_count prior_hour_count"
    check("market_order_surges", columns, expected, market_orders=orders)


def test_decode_losses_are_counted_by_field_and_arrival_hour(check):
    messages = [
        record(0, NOON, order_message(bid_price="1")),
        record(1, NOON + 3599, "junk"),
    ]
    messages += [record(2, NOON + 3600, order_message(seconds=-1))]
    columns = (
        "hour_start record_count without_symbol without_bid_price without_event_time"
    )
    expected = [(at(NOON), 2, 1, 2, 1), (at(NOON + 3600), 1, 0, 0, 1)]
    check("market_decode_losses", columns, expected, market_topic=messages)


def test_previous_close_is_strictly_earlier_and_price_band_is_inclusive(check):
    prices = [(1, "2024-09-01", "A", 10.0), (2, "2024-11-02", "A", 20.0)]
    orders = [
        order(n, 43_199, bid_price=bid)
        for n, bid in enumerate([8.99, 9.0, 11.0, 11.01])
    ]
    orders += [order(4, 43_200), order(5, 0, "B")]
    expected = [
        (0, 10, True),
        (1, 10, False),
        (2, 10, False),
        (3, 10, True),
        (4, 20, True),
    ]
    tables = {"market_orders": orders, "stock_prices": prices}
    columns = "order_id close_price off_band"
    check("orders_vs_previous_close", columns, [*expected, (5, None, None)], **tables)


def test_temperature_is_forward_filled_for_at_most_fifteen_minutes(check):
    rows = make_temperature_readings((0, 10), (0, 30), (600, 50), (2700, 7))
    expected = [
        (at(NOON), 900, 30),
        (at(NOON + 900), 600, 50),
        (at(NOON + 2700), 900, 7),
    ]
    columns = "start_time covered_seconds temp_avg"
    check("sensor_time_weighted_means", columns, expected, sensor_readings=rows)


def test_resampling_interpolates_gaps_of_at_most_one_hour(check):
    rows = make_temperature_readings((0, 0), (3600, 12), (7201, 99))
    expected = [
        (at(NOON + 300 * n), float(n), 3600 if n % 12 else 0) for n in range(13)
    ]
    columns = "grid_time temperature gap_seconds"
    check("sensor_resample_fill", columns, expected, sensor_readings=rows)


def test_rollup_average_is_weighted_by_reading_count(check):
    periods = [("quarter_hour", NOON, 2, 15), ("quarter_hour", NOON + 900, 1, 60)]
    periods += [("hour", NOON, 3, 30), ("day", MIDNIGHT - 86_400, 3, 30)]
    expected = [
        (grain, at(t), sensor, *metrics)
        for grain, t, *metrics in periods
        for sensor in ("a", None)
    ]
    columns = "grain start_time sensor_uuid reading_count temp_avg"
    rows = make_temperature_readings((0, 10), (899, 20), (900, 60))
    check("sensor_rollup_levels", columns, expected, sensor_readings=rows)


@pytest.mark.parametrize(("last", "expected"), [(3899, []), (3900, [(2, 37.5, 60)])])
def test_hourly_window_is_emitted_when_watermark_reaches_its_end(check, last, expected):
    rows = make_temperature_readings((0, 10), (899, 20), (900, 60), (last, 0))
    columns = "window_count temp_avg peak_temp_avg"
    check("sensor_hourly_of_windows_stream", columns, expected, sensor_readings=rows)


def test_three_latest_windows_use_their_most_recent_writes(check):
    def make_log_entry(
        start: int, duration: int, radiation_level: int | None, batch_id: int
    ) -> tuple:
        return (
            "a",
            at(NOON + start),
            at(NOON + start + duration),
            None,
            None,
            radiation_level,
            batch_id,
        )

    write_log = [
        make_log_entry(0, 900, 1, 9),
        make_log_entry(300, 900, 2, 1),
        make_log_entry(300, 600, 3, 1),
    ]
    write_log += [
        make_log_entry(600, 900, 4, 1),
        *[make_log_entry(600, 900, None, 2)] * 2,
    ]
    expected = [(1, None), (2, 3), (3, 2)]
    check(
        "latest_windows_per_sensor",
        "recency max_radiation_level",
        expected,
        prior_writes=write_log,
    )


# The first batch advances the watermark to noon. Reading 2 arrives just before that batch's cutoff.
EVENT_ARRIVAL_OFFSETS = [(300, 0), (-1, 179), (0, 180), (-1, 180), (-601, 180)]
LATE_READINGS = [
    make_reading(
        n,
        "a",
        NOON + offset,
        arrived_at=at(NOON + arrival),
        ambient_temperature=float(n),
    )
    for n, (offset, arrival) in enumerate(EVENT_ARRIVAL_OFFSETS, 1)
]


def test_late_reading_is_dropped_from_windows_ending_at_or_before_watermark(check):
    columns = "reading_id watermark_time windows_lost"
    expected = [(4, at(NOON), 1), (5, at(NOON), 3)]
    check("sensor_late_readings", columns, expected, sensor_readings=LATE_READINGS)


def test_longer_watermark_delays_drop_less_late_data(check):
    expected = [(0, 2, 2, 1, 6 / 15), (1, 3, 1, 1, 4 / 15), (5, 3, 1, 1, 4 / 15)]
    expected += [(15, 4, 1, 0, 1 / 15), (60, 5, 0, 0, 0), (360, 5, 0, 0, 0)]
    check("watermark_delay_tradeoff", "*", expected, sensor_readings=LATE_READINGS)


def test_repair_lists_only_windows_with_dropped_readings(check):
    expected = [(at(NOON - 600), 1, 0, None, 5), (at(NOON - 300), 1, 0, None, 5)]
    expected += [(at(NOON), 2, 1, 2, 11 / 3)]
    columns = "end_time late_count on_time_count streamed_temp_avg temp_avg"
    check("sensor_late_window_repair", columns, expected, sensor_readings=LATE_READINGS)


def test_clock_offset_over_one_day_counts_as_reset(check):
    rows = make_temperature_readings(
        (-86_401, 0), (-86_400, 0), (5, 0), (86_400, 0), (86_401, 0)
    )
    check("sensor_clock_offsets", "*", [("a", 5, 2, 5, 86_400)], sensor_readings=rows)


def test_partition_audit_counts_offset_gaps_and_treats_equal_timestamps_as_ordered(
    check,
):
    messages = [
        record(5, NOON),
        record(6, NOON, None),
        record(9, NOON - 1, "é"),
        record(11, NOON),
    ]
    messages += [record(0, NOON, partition_no=1)]
    partition_stats = [
        (0, 4, 5, 11, 3, 2, 1, 4, 1, 1.6),
        (1, 1, 0, 0, 0, 0, 0, 1, 0, 0.4),
    ]
    expected = [("price_topic", *row) for row in partition_stats]
    check("topic_partition_audit", "*", expected, price_topic=messages)


def test_busiest_partition_tie_is_broken_by_lowest_partition_number(check):
    arrivals = [(3, 0), (2, 179), (3, 180)]
    messages = [
        record(n, NOON + s, partition_no=partition)
        for n, (partition, s) in enumerate(arrivals)
    ]
    columns = "slot_start active_partitions busiest_partition"
    expected = [(at(NOON), 2, 2), (at(NOON + 180), 1, 3)]
    check("topic_throughput", columns, expected, sensor_topic=messages)


def test_resend_matches_on_key_and_payload_and_counts_in_its_arrival_hour(check):
    messages = [
        record(0, NOON + 3599),
        record(1, NOON + 3600),
        record(2, NOON + 3600, record_key=b"k"),
    ]
    expected = [(at(NOON), 1, 0), (at(NOON + 3600), 2, 1)]
    check(
        "topic_resend_audit",
        "hour_start record_count resent_count",
        expected,
        price_topic=messages,
    )


def test_top_level_json_fields_are_counted_by_exact_name_and_type(check):
    messages = records(
        ['{"a":1,"A":{"b":2}}', '{"a":"1"}', '{"a":2.5}', '[{"a":1}]', None, "{}"]
    )
    expected = [
        ("a", "number", 2),
        ("a", "string", 1),
        ("A", "object", 1),
        (None, "unreadable", 2),
    ]
    check(
        "payload_field_census",
        "field_name json_kind record_count",
        expected,
        market_topic=messages,
    )


def test_replay_starts_at_timestamp_and_includes_later_out_of_order_records(check):
    start_time = MIDNIGHT + 420
    messages = [record(0, start_time - 1), record(1, start_time), record(2, NOON)]
    messages += [record(7, start_time - 1, partition_no=1)]
    columns = "record_offset start_offset"
    check("topic_replay_from_time", columns, [(1, 1), (2, 1)], market_topic=messages)


def test_max_drawdown_picks_earliest_tie_and_recovers_at_peak_price(check):
    expected = [("A", 0.5, date(2024, 10, 1), date(2024, 10, 3), date(2024, 10, 5))]
    check(
        "price_max_drawdown",
        "*",
        expected,
        stock_prices=closes(8, 8, 4, 7.99, 8, 16, 8),
    )


def test_moving_average_requires_twenty_closes_and_volatility_twenty_returns(check):
    expected = [
        (None, None, None),
        *[(0, None, None)] * 18,
        (0, 10, None),
        (2, 11, 0.2**0.5),
    ]
    columns = "simple_return moving_avg volatility"
    check(
        "price_moving_statistics",
        columns,
        expected,
        stock_prices=closes(*[10] * 20, 30),
    )


def test_routing_audit_requires_exact_key_match(check):
    payload = '{"date":"d","symbol":"AAPL","price":1}'
    cases = [
        (b"AAPL", 0, payload),
        (b"aapl", 0, payload),
        (None, 1, payload),
        (b"AAPL", 1, "junk"),
    ]
    messages = [
        record(n, NOON, v, record_key=k, partition_no=p)
        for n, (k, p, v) in enumerate(cases)
    ]
    expected = [(1, True, True), (2, False, True), (3, True, False)]
    check(
        "price_routing_audit",
        "record_offset misrouted key_mismatch",
        expected,
        price_topic=messages,
    )


def test_file_conflicts_ignore_numeric_formatting(check):
    lines = [(1, 1, "header"), (1, 9, "d,1,5"), (2, 1, "d,7,7"), (2, 2, "d,1.0,4")]
    check(
        "price_file_conflicts", "*", [("d", "MSFT", 4, 4, 5, 2, 2)], price_lines=lines
    )


def test_empty_body_is_ingested_but_null_body_is_not(check):
    cases = [("message", ""), ("message", None), ("status", None), ("Message", "x")]
    messages = [
        (n, "market-orders", *fields, at(NOON)) for n, fields in enumerate(cases)
    ]
    messages += [messages[0], (9, "Market-Orders", "message", "x", at(NOON))]
    other_outcomes = [
        (name, 1, 0)
        for name in ("no_body", "notice", "unknown_kind", "unmapped_channel")
    ]
    columns = "outcome delivery_count repeat_count"
    check(
        "feed_delivery_account",
        columns,
        [("landed", 2, 1), *other_outcomes],
        feed_messages=messages,
    )


def test_csv_profile_counts_distinct_strings_and_requires_full_numeric_match(check):
    texts = ['"n";"x"', "7;a", '"7";a', "7.0;a", " 8;a", '"";a', "1e1;a", ""]
    lines = [(1, line_no, text) for line_no, text in enumerate(texts, 1)]
    expected = [
        (1, "n", 1, 5, 4, 3, 4, 7, 10, 7.75),
        (2, "x", 0, 6, 1, 1, 0, None, None, None),
    ]
    check("bank_csv_profile", "*", expected, bank_lines=lines)
