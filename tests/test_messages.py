"""Tests for encoding and decoding the three wire formats. The corrupt messages are synthetic."""

from __future__ import annotations

import json
import math
import random
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from feedloom.market import wire as orders
from feedloom.prices import wire as prices
from feedloom.schemas import BROKER_RECORD, SENSOR_READING, SENSOR_TOPIC
from feedloom.sensors import intake, wire
from feedloom.sinks.receipts import Receipt
from feedloom.sources.tables import read_table
from feedloom.sources.topics import TopicTable
from tests.support import (
    NOON,
    assert_rows_equal,
    create_df,
    order_message,
    make_reading,
    records,
    collect_sorted_rows,
    sensor_message,
)

VALID = (None, None)
VALIDATION_CASES = [
    (sensor_message(), VALID),
    (f" {sensor_message()}\n", VALID),
    (sensor_message(extra={"humidity": 5}), VALID),
    (sensor_message('say "\\hi"'), VALID),
    (sensor_message("\N{REPLACEMENT CHARACTER}"), VALID),
    (sensor_message("", seconds=0), VALID),
    (
        sensor_message(humidity="1.5d", photosensor=" 1.5 ", radiation_level="NaN"),
        VALID,
    ),
    (sensor_message(seconds=float(NOON)), VALID),
    (sensor_message().replace(str(NOON), "1.5e9"), VALID),
    (None, ("no_payload", None)),
    ("", ("no_payload", None)),
    ("junk", ("not_object", None)),
    (f"[{sensor_message()}]", ("not_object", None)),
    (sensor_message() * 2, ("not_object", None)),
    (sensor_message()[:-1], ("not_object", None)),
    (sensor_message()[:-1] + ",}", ("not_object", None)),
    (sensor_message("é").encode("latin-1"), ("not_object", None)),
    (sensor_message(humidity=None), ("missing_field", "humidity")),
    (sensor_message().replace("humidity", "Humidity"), ("missing_field", "humidity")),
    (sensor_message(5, humidity=None), ("missing_field", "humidity")),
    (sensor_message(5, humidity=74.8), ("wrong_kind", "sensor_uuid")),
    (sensor_message(photosensor="abc", humidity=74.8), ("wrong_kind", "humidity")),
    (sensor_message(seconds=str(NOON)), ("wrong_kind", "timestamp")),
    (sensor_message(seconds=0.5, humidity="20,5"), ("bad_number", "humidity")),
    (sensor_message(seconds=NOON + 0.5), ("bad_timestamp", "timestamp")),
    (sensor_message(seconds=2**63), ("bad_timestamp", "timestamp")),
]


def topic(spark, payloads):
    return create_df(spark, BROKER_RECORD, records(payloads))


def test_sensor_validation_reports_first_failure_reason(spark):
    records_df = topic(spark, [payload for payload, _ in VALIDATION_CASES])
    expected = [
        (offset, *outcome) for offset, (_, outcome) in enumerate(VALIDATION_CASES)
    ]
    columns = ("record_offset", "reason", "field_name")
    assert_rows_equal(wire.validate_readings(records_df).select(*columns), expected)
    assert_rows_equal(
        wire.get_rejected_readings(records_df).select(*columns),
        [r for r in expected if r[1]],
    )


def decode_in_python(text: str) -> tuple | None:
    number_pattern = (
        r"[\x00-\x20]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[dDfF]?[\x00-\x20]*"
    )
    try:
        message = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        sensor = message["sensor_uuid"]
        seconds = message["timestamp"]
        measures = [
            float(re.fullmatch(number_pattern, message[name])[1])
            for name in wire.MEASURES
        ]
    except (ValueError, KeyError, TypeError):
        return None
    is_bigint = (
        isinstance(seconds, Decimal)
        and -(2**63) <= seconds < 2**63
        and seconds % 1 == 0
    )
    return (
        (sensor, *measures, int(seconds))
        if is_bigint and isinstance(sensor, str)
        else None
    )


def test_strict_decoding_matches_python_on_mutated_messages(spark):
    rng, payloads = random.Random(2), []
    members = json.loads(sensor_message())
    reordered = {name: members[name] for name in wire.MESSAGE_FORMAT.usual_orders[0]}
    for text in [
        sensor_message(),
        json.dumps(reordered, separators=(",", ":")),
    ] * 20_000:
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice('"\\{}[],: \t.-+07de')
            text = text[:position] + inserted + text[position + rng.randrange(3) :]
        payloads.append(text)
    decoded = enumerate(map(decode_in_python, payloads))
    expected = [(offset, *fields) for offset, fields in decoded if fields]
    actual_df = wire.decode_readings(topic(spark, payloads)).select(
        "record_offset", *wire.FIELDS
    )
    assert_rows_equal(actual_df, expected)
    assert len(expected) > 500


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.text(), *[st.floats()] * 4, st.integers(-(2**63), 2**63 - 1)),
        min_size=40,
    )
)
def test_readings_encode_decode_round_trip(spark, rows):
    readings_df = create_df(
        spark, SENSOR_READING, [dict(zip(wire.FIELDS, row)) for row in rows]
    )
    decoded_df = wire.decode_readings(
        wire.encode_readings(readings_df).select("payload"), "fail"
    )
    assert sorted(
        repr(tuple(row)) for row in decoded_df.select(*wire.FIELDS).collect()
    ) == sorted(map(repr, rows))


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.text(), st.text(), st.floats(allow_nan=False, allow_infinity=False)
        ),
        min_size=40,
    )
)
def test_prices_encode_decode_round_trip(spark, rows):
    prices_df = create_df(spark, "price_date string, symbol string, price double", rows)
    decoded_df = prices.decode_prices(
        prices_df.select(prices.encode_price_payload().alias("payload")), "fail"
    )
    assert sorted(
        map(tuple, decoded_df.select(*prices_df.columns).collect())
    ) == sorted(rows)


def test_republish_writes_wire_format_and_rejects_incomplete_readings(spark, tmp_path):
    edge_values = {
        "photosensor": 1.5e7,
        "humidity": math.nan,
        "ambient_temperature": -2e-4,
    }
    rows = [
        make_reading(1, 'ø/"', -5, **edge_values),
        make_reading(2, "a", NOON, humidity=None),
    ]
    topics = TopicTable(spark, str(tmp_path))
    receipt = intake.republish_readings(create_df(spark, SENSOR_READING, rows), topics)
    assert receipt == Receipt(SENSOR_TOPIC, written=1, refused=1)
    payload = (
        '{"sensor_uuid":"ø/\\"","photosensor":"1.5E7","radiation_level":"200.0","humidity":"NaN",'
        '"ambient_temperature":"-2.0E-4","timestamp":-5}'
    )
    stored_df = topics.read(SENSOR_TOPIC).select("record_key", "payload")
    assert collect_sorted_rows(stored_df) == [(None, payload.encode())]


def test_archived_readings_encode_decode_round_trip(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    archive_df = read_table(spark, data_dir, "sensor_readings").select(
        "reading_id", *wire.FIELDS
    )
    decoded_df = wire.decode_readings(intake.sensor_encode(spark, data_dir), "fail")
    complete_rows = [row for row in collect_sorted_rows(archive_df) if None not in row]
    assert_rows_equal(decoded_df.select(*archive_df.columns), complete_rows)


def test_fail_fast_load_reports_invalid_record_and_writes_nothing(spark, tmp_path):
    records_df = topic(spark, [sensor_message(), sensor_message(humidity="abc")])
    with pytest.raises(
        intake.InvalidRecordError, match='"record_offset":1.*bad_number.*humidity'
    ):
        intake.load_all_or_nothing(records_df, f"{tmp_path}/readings")
    assert not (tmp_path / "readings").exists()
    assert (
        intake.load_all_or_nothing(records_df.limit(1), f"{tmp_path}/readings").count()
        == 1
    )


def test_fail_fast_raises_even_if_no_field_is_selected(spark):
    with pytest.raises(SparkRuntimeException, match="not_object"):
        prices.decode_prices(topic(spark, ["junk"]), "fail").count()


def test_recovery_repairs_only_quoting_errors(spark, tmp_path):
    rejects = [
        sensor_message(seconds=str(NOON), humidity=61.5),
        sensor_message(seconds="-5"),
        sensor_message(humidity=61.5, photosensor="20,5"),
    ]
    stored_df = intake.recover_rejects(topic(spark, rejects), f"{tmp_path}/again")
    assert_rows_equal(
        stored_df.select(
            "record_offset", "outcome", "repaired_fields", "humidity", "payload"
        ),
        [
            (0, "recovered", 2, 61.5, None),
            (1, "quarantined", None, None, rejects[1].encode()),
            (2, "quarantined", None, None, rejects[2].encode()),
        ],
    )


def test_invalid_order_field_nulls_only_its_own_column(spark):
    all_nulls = (None,) * 5
    cases = [
        (order_message(), ("Acme", "limit", 10.0, 5, NOON)),
        (order_message(bid_price="10"), ("Acme", "limit", None, 5, NOON)),
        (order_message(None, order_quantity=7.0), (None, "limit", 10.0, None, NOON)),
        (
            order_message(bid_price={"symbol": "inner"}),
            ("Acme", "limit", None, 5, NOON),
        ),
        (order_message(seconds=2**63), ("Acme", "limit", 10.0, 5, None)),
        (order_message()[:-1], all_nulls),
        (order_message()[:-3], all_nulls),
        (order_message(bid_price="10")[:-3], all_nulls),
        (f"[{order_message()}]", all_nulls),
        ('{symbol:"Acme"}', all_nulls),
        (b"\xff", all_nulls),
        (None, all_nulls),
    ]
    decoded_df = orders.decode_orders(topic(spark, [payload for payload, _ in cases]))
    expected = [(offset, *fields) for offset, (_, fields) in enumerate(cases)]
    assert_rows_equal(decoded_df.select("record_offset", *orders.FIELDS), expected)


def test_malformed_order_json_decodes_to_all_nulls(spark):
    message = order_message()
    malformed = [message[:length] for length in range(len(message))]
    malformed += [
        message.replace("Acme", text) for text in ("A\\qme", "A\tme", 'A"me', "\\u12")
    ]
    malformed += [
        message.replace("10.0", text) for text in ("010", "1.", "+1", "ten", "", "[1")
    ]
    decoded_df = orders.decode_orders(topic(spark, malformed)).select(*orders.FIELDS)
    assert collect_sorted_rows(decoded_df.distinct()) == [(None,) * 5]


def test_timestamp_is_validated_without_precision_loss(spark):
    cases = {
        "1.73054880000000001e9": None,
        "1e-400": None,
        "1e-999999999": None,
        "9.223372036854775808e18": None,
        f"{NOON}.{'0' * 40}1": None,
        f"{NOON}.{'0' * 40}": NOON,
        "9007199254740993e0": 9007199254740993,
        "9.223372036854775807e18": 2**63 - 1,
        "-0e7": 0,
    }
    message = sensor_message('1e5 "2" \\', extra={"timestamp": 1e30})
    validated_df = wire.validate_readings(
        topic(spark, [message.replace(str(NOON), n) for n in cases])
    )
    assert collect_sorted_rows(
        validated_df.select("record_offset", "epoch_seconds", "reason")
    ) == [
        (offset, value, "bad_timestamp" if value is None else None)
        for offset, value in enumerate(cases.values())
    ]


def test_relaxed_decoding_repairs_only_quoting_errors(spark):
    cases = [
        (
            "{symbol:'Vek Mills',timestamp:7,trade_type:\"limit\"}",
            ("Vek Mills", 7, True),
        ),
        (
            """{'symbol' : 'a,b:{"c"}', timestamp\t: 7, ok:true}""",
            ('a,b:{"c"}', 7, True),
        ),
        (r"""{symbol:'it\'s \"\u00e9\\',timestamp:"7"}""", ("it's \"é\\", None, True)),
        ("""{"symbol" : "it's a: 'b'","timestamp":7}""", ("it's a: 'b'", 7, False)),
        ("{symbol:'',timestamp:7}", ("", 7, True)),
    ]
    malformed = [
        "{timestamp:7,symbol:'cut",
        "{timestamp:7",
        "[{timestamp:7}]",
        "{timestamp:7,a:b}",
    ]
    records_df = topic(spark, [*(payload for payload, _ in cases), *malformed])
    decoded_df = orders.decode_orders(records_df, relaxed=True).dropna(
        "all", subset=list(orders.FIELDS)
    )
    assert collect_sorted_rows(
        decoded_df.select("record_offset", "symbol", "epoch_seconds", "relaxed")
    ) == [(offset, *fields) for offset, (_, fields) in enumerate(cases)]
