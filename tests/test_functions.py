"""Tests for the numeric, timestamp and JSON column functions."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from feedloom.functions import numbers, times
from feedloom.functions.json_members import with_json_object
from feedloom.functions.staging import with_computed
from feedloom.market.flow import add_local_times
from tests.plans import get_physical_plan
from tests.support import assert_rows_equal, at, create_df, overridden

PARSING_CASES = {
    numbers.read_int: {
        "7": 7,
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
    },
    numbers.read_bigint: {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        " 7": None,
        "٧": None,
    },
    numbers.read_decimal: {
        "1.5e2": 150.0,
        "-.5": -0.5,
        "7.": 7.0,
        "1e999": None,
        "7\n": None,
    },
    numbers.read_measurement: {
        " 1.5d ": 1.5,
        "2F": 2.0,
        "NaN": math.nan,
        "-NaN": math.nan,
        "+Infinity": math.inf,
        "inf": None,
        "0x1p3": None,
        "20,5": None,
        "": None,
    },
    numbers.read_whole_value: {
        "7.0": 7,
        "1.5e9": 1_500_000_000,
        "-0.0": 0,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
        "7.5": None,
        "7.00000000000000000000000001": None,
        "1e-30": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSING_CASES)
def test_number_parsers_accept_only_valid_formats(spark, read, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        text_df = create_df(
            spark, "text string", [(text,) for text in PARSING_CASES[read]]
        )
        assert_rows_equal(
            text_df.select("text", read(F.col("text"))), PARSING_CASES[read].items()
        )


def format_shortest_scientific(value: float) -> str:
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    sign, digits, exponent = Decimal(repr(value)).normalize().as_tuple()
    fraction = "".join(map(str, digits[1:])) or "0"
    return f"{'-' * sign}{digits[0]}.{fraction}E{len(digits) + exponent - 1}"


def test_format_shortest_decimal_matches_python(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        201.0,
        0.001,
        0.00099,
        9999999.0,
        1e7,
        1.5e7,
        2e-4,
        2e23,
        1e23,
        8.41e21,
    ]
    values += [rng.uniform(-1000, 1000) for _ in range(3000)]
    values += [
        float(f"{rng.randrange(10**6)}e{rng.randint(-40, 40)}") for _ in range(3000)
    ]
    values += filter(math.isfinite, struct.unpack("3000d", rng.randbytes(8 * 3000)))
    df = create_df(spark, "value double", [(value,) for value in values])
    actual = df.select(
        "value", numbers.format_shortest_decimal(F.col("value"))
    ).collect()
    assert [
        (text, format_shortest_scientific(value))
        for value, text in actual
        if text != format_shortest_scientific(value)
    ] == []


def test_event_time_covers_1970_to_2199(spark):
    last = times.LAST_EVENT_SECOND
    expected = [
        (-1, None),
        (0, at(0)),
        (last, at(last)),
        (last + 1, None),
        (2**63 - 1, None),
    ]
    seconds_df = create_df(spark, "seconds bigint", expected)
    assert_rows_equal(
        seconds_df.select("seconds", times.event_time(F.col("seconds"))), expected
    )
    assert (at(last).year, at(last + 1).year) == (2199, 2200)


def test_duration_parsing():
    texts = ["1 second", " 15 Minutes", "2 hours", "1 day"]
    assert list(map(times.duration_seconds, texts)) == [1, 900, 7200, 86400]
    for text in ["", "15", "-5 minutes", "1 month", "1.5 hours"]:
        with pytest.raises(ValueError):
            times.duration_seconds(text)


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Australia/Lord_Howe", "Asia/Kathmandu"]
)
def test_local_times_match_zoneinfo_for_a_full_year(spark, zone):
    year = range(1_704_067_200, 1_735_689_600, 1800)
    orders_df = create_df(
        spark, "order_id bigint, epoch_seconds bigint", zip(year, year)
    )
    expected = []
    for second in year:
        local_time = at(second).astimezone(ZoneInfo(zone))
        is_ambiguous = (
            local_time.replace(fold=0).utcoffset()
            != local_time.replace(fold=1).utcoffset()
        )
        offset_minutes = int(local_time.utcoffset().total_seconds()) // 60
        expected.append(
            (
                second,
                at(second),
                f"{local_time:%Y-%m-%d %H:%M:%S}",
                offset_minutes,
                is_ambiguous,
            )
        )
    assert_rows_equal(add_local_times(orders_df, zone), expected)


def test_with_json_object_requires_a_single_complete_object(spark):
    expected = {'{"a":1}': 1, " {} \n": 0, '{"a":{"b":1},"A":2}': 2}
    invalid = [
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{},1]",
        "[{}]",
        "{",
        "7",
        '"{}"',
        "null",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    text_df = create_df(spark, "text string", [(text,) for text in expected])
    parsed_df = with_json_object(text_df, "members", F.col("text"))
    assert_rows_equal(
        parsed_df.selectExpr("text", "array_size(map_keys(members))"), expected.items()
    )


def test_filter_does_not_duplicate_computed_expression(spark):
    digests_df = with_computed(spark.range(9), digest=F.md5(F.col("id").cast("string")))
    assert (
        get_physical_plan(digests_df.filter("digest > '1' AND digest < 'e'")).count(
            "md5("
        )
        == 1
    )
