"""Small versions of all standard tables, full of edge cases that are rare in recorded traffic.

All data is synthetic, including the deliberately corrupted messages and lines. Timestamps fall on
window boundaries and delivery cutoffs, clocks jump, and one hot key holds a third of the rows.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import NOON, at, order_message, sensor_message, write_tables

SENSORS = ["hot", "hot", "hot", "a", "A", " a", "", "prøbe", "😀"]
SYMBOLS = ["AAPL", "AAPL", "AAPL", "MSFT", "aapl", "", "Acme, Inc", "￮", "😀"]
TRADE_TYPES = ["limit", "market"] * 4 + [
    " LIMIT ",
    "day",
    "Fill or Kill",
    "stop\t",
    "",
    None,
]
SPECIAL_VALUES = [None, math.nan, math.inf, -math.inf, 0.0]
DELIVERY_CUTOFF = NOON + 6 * 3600 + 420

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[]",
    b"7",
    b"null",
    b"junk",
    b'{"a":',
    b"\x8f\xc3",
    b'{"a":"\xff"}',
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    chance = random.Random(seed)
    return write_tables(
        folder,
        sensor_readings=_generate_readings(chance),
        market_orders=_generate_orders(chance),
        sensor_topic=_generate_topic_records(chance, _generate_sensor_payload),
        market_topic=_generate_topic_records(chance, _generate_order_payload),
        price_topic=_generate_topic_records(
            chance, _generate_price_payload, keys=[*SYMBOLS, None]
        ),
        feed_messages=_generate_feed_messages(chance),
        sensor_lines=_generate_sensor_lines(chance),
        price_lines=_generate_file_rows(
            chance, "date,first,second", _generate_price_line
        ),
        bank_lines=_generate_file_rows(
            chance,
            '"acct";"age";"job; kind";"bal";"visits";"note"',
            _generate_bank_line,
        ),
        stock_prices=_generate_stock_prices(chance),
        prior_writes=_generate_prior_writes(chance),
    )


def _generate_timestamps(chance: random.Random) -> tuple[int, float]:
    """Return event and arrival epoch seconds near a cutoff; the second cutoff is near midnight."""
    arrival = (
        DELIVERY_CUTOFF
        + 6 * 3600 * chance.randrange(3)
        + 60 * chance.randrange(-70, 70)
    )
    lateness = chance.choice([0] * 12 + [1, -1, 299, 300, 301, 600, 900, 3600, -240])
    outlier_time = chance.choice([None] * 80 + [0, 1, 299, -1, 7_258_118_400, 2**62])
    seconds = arrival - lateness if outlier_time is None else outlier_time
    return seconds, arrival + chance.choice([0, 0, 0.5, -0.001])


def _generate_measure(chance: random.Random, normal_value: float) -> float | None:
    return chance.choice(SPECIAL_VALUES) if chance.random() < 0.05 else normal_value


def _generate_readings(chance: random.Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        sensor, (seconds, arrival) = chance.choice(SENSORS), _generate_timestamps(
            chance
        )
        is_stuck = seconds // 1500 % 3 == 0
        temperature = (
            18.5 if is_stuck else chance.choice([chance.gauss(20, 1)] * 40 + [85.0])
        )
        radiation = chance.choice(
            [200.0, 209.9, 210.0, 212.0, 212.0, 214.9, 215.0, 230.5]
        )
        if chance.random() < 0.01:
            radiation = chance.choice([3e9, -7.9, 400.0])
        measures = (
            chance.uniform(700, 900),
            radiation,
            chance.uniform(60, 100),
            temperature,
        )
        rows.append(
            (
                sensor,
                *(_generate_measure(chance, m) for m in measures),
                seconds,
                at(arrival),
            )
        )
    for offset in (0, 600, 1201, 4801, 8402):
        rows.append(("rare", 1.0, 1.0, 1.0, float(offset), NOON + offset, at(NOON)))
    rows += [("blank", None, None, None, None, NOON, at(NOON))]
    rows += (
        chance.sample(rows, 100)
        + [("hot", 1.0, 216.0, 1.0, 99.0, DELIVERY_CUTOFF, at(DELIVERY_CUTOFF))] * 300
    )
    chance.shuffle(rows)
    return [(index - 50, *row) for index, row in enumerate(rows)]


def _generate_orders(chance: random.Random) -> list[tuple]:
    rows = []
    for order_id in range(2500):
        seconds, arrival = _generate_timestamps(chance)
        rows.append(
            (
                order_id,
                chance.choice([*SYMBOLS, None, f"S{chance.randrange(15)}"]),
                chance.choice(TRADE_TYPES),
                _generate_measure(
                    chance, chance.choice([chance.uniform(80, 120), -1.0, 100.0])
                ),
                chance.choice([1, 1, 2, 100, 0, -5, 2**40, None]),
                chance.choice([seconds] * 30 + [None]),
                at(arrival),
            )
        )
    return rows


def _maybe_corrupt(chance: random.Random, message: str) -> bytes | None:
    variants = [
        f" {message}\n",
        f"[{message}]",
        message[:-9],
        message.replace('":', '" : '),
    ]
    return chance.choice(
        [message.encode()] * 60 + [v.encode() for v in variants] + MALFORMED_PAYLOADS
    )


def _generate_sensor_payload(chance: random.Random, seconds: int) -> bytes | None:
    edge_values = ["1.5d", " 2e1 ", "NaN", "-Infinity", "20,5", "", "inf", "0x1p3"]
    edge_values += [7, 7.5, None, [], True]
    timestamps = [seconds] * 25 + [
        float(seconds % 2**40),
        0.5,
        str(seconds),
        "-5",
        10**20,
        None,
        {},
    ]
    edge_fields = chance.sample(
        ["humidity", "photosensor", "extra"], chance.choice([0] * 6 + [1, 2])
    )
    fields = {name: chance.choice(edge_values) for name in edge_fields}
    fields["ambient_temperature"] = f"{chance.gauss(20, 3):.2f}"
    fields["radiation_level"] = chance.choice(["200", "201.9", "-3.5", "199", "3e9"])
    sensor = chance.choice([*SENSORS * 3, 'quo"te', 5])
    message = sensor_message(sensor, chance.choice(timestamps), **fields)
    return _maybe_corrupt(
        chance, message + chance.choice([""] * 40 + [" x", ",1", "]", "{}"])
    )


def _generate_order_payload(chance: random.Random, seconds: int) -> bytes | None:
    message = order_message(
        chance.choice([*SYMBOLS, None]),
        chance.choice([seconds] * 25 + [float(seconds), str(seconds), 10**20]),
        trade_type=chance.choice(TRADE_TYPES),
        bid_price=chance.choice([chance.uniform(1, 9), 7, 0, -1.5, "7.5", None, [1]]),
        order_quantity=chance.choice([1, 20, -3, 2**40, 7.0, "7", 2**63, {"a": 1}]),
    )
    return _maybe_corrupt(chance, message)


def _generate_price_payload(chance: random.Random, _: int) -> bytes | None:
    day = chance.choice(
        ['"2024-11-01"', '"2024-11-02"', '"11/02/2024"', '""', "20241101", "null"]
    )
    price = chance.choice(
        [f"{chance.uniform(1, 9):.2f}"] * 5 + ["7", "1e2", '"7"', "true"]
    )
    return _maybe_corrupt(
        chance, f'{{"price":{price},"date":{day},"symbol":"{chance.choice(SYMBOLS)}"}}'
    )


def _generate_topic_records(
    chance: random.Random, payload_fn, keys=(None,)
) -> list[tuple]:
    rows, offset = [], 60_000
    for _ in range(1200):
        (seconds, arrival), key = _generate_timestamps(chance), chance.choice(keys)
        offset += chance.choice([1] * 30 + [2, 30_000])
        metadata = (offset, chance.choice([0, 0, 0, 1, 1, 2]), "test")
        key_bytes = None if key is None else key.encode()
        rows.append((*metadata, key_bytes, payload_fn(chance, seconds), at(arrival), 0))
    return rows


def _generate_feed_messages(chance: random.Random) -> list[tuple]:
    rows = []
    for message_id in range(1200):
        seconds, arrival = _generate_timestamps(chance)
        channel = chance.choice(
            ["sensor-network", "market-orders"] * 5 + ["Sensor-Network", None]
        )
        body = (
            _generate_order_payload
            if channel == "market-orders"
            else _generate_sensor_payload
        )(chance, seconds)
        message_type = chance.choice(
            ["message"] * 10 + ["status", "presence", "message "]
        )
        text = None if body is None else body.decode(errors="replace")
        rows.append((message_id, channel, message_type, text, at(arrival)))
    return rows + rows[:40]


def _generate_sensor_lines(chance: random.Random) -> list[tuple]:
    rows = []
    for line_no in range(1200):
        seconds, arrival = _generate_timestamps(chance)
        sensor = chance.choice([f'"{name}"' for name in SENSORS] + ["null"])
        temperature = chance.choice(
            [f"{chance.gauss(20, 3):.2f}"] * 5 + ["7", '"7"', "null"]
        )
        measures = f'"temperature":{temperature},"humidity":5'
        line = f'{{"sensor_id":{sensor},"timestamp":{seconds},{measures}}}'
        rows.append(
            (
                line_no,
                (_maybe_corrupt(chance, line) or b"").decode(errors="replace"),
                at(arrival),
            )
        )
    return rows


def _generate_price_line(chance: random.Random) -> str:
    prices = ["1.5", "20", "310.25"] * 4 + [
        "\t2.5f ",
        "-.5e1",
        "",
        "NaN",
        "1e999",
        '"1',
        "n/a",
    ]
    day = chance.choice(["2024-11-01", " 1/2/2024\t", "", 'a"b\\'])
    fields = [day, *chance.choices(prices, k=3)]
    return ",".join(fields[: chance.choice([3] * 8 + [0, 2, 4])])


def _generate_bank_line(chance: random.Random) -> str:
    fields = [
        chance.choice(["7000000001", '"12"', "+5", "", "-9223372036854775808"]),
        chance.choice(["30", "41", '""', "-7"] * 5 + ["2147483648"]),
        chance.choice(
            ['"a; b"', "plain", " padded ", '"say \\"hi\\""', "", '"größe 😀"', "#5"]
        ),
        chance.choice(["10", "1.25e3", "-.5", "7.", ""]),
        chance.choice(["1", "2", "7"] * 3 + ["n/a", "7.0"]),
        chance.choice(['""', '"note"', ""]),
        "surplus",
    ]
    return ";".join(fields[: chance.choice([6] * 10 + [0, 3, 7])])


def _generate_file_rows(chance: random.Random, header: str, line_fn) -> list[tuple]:
    line_counts = {-3: 4, 2: 1, 5: 400, 6: 30, 90: 2}
    rows = [
        (file_id, line_no, header if line_no == 1 else line_fn(chance))
        for file_id, line_count in line_counts.items()
        for line_no in range(1, line_count + 1)
    ]
    chance.shuffle(rows)
    return rows


def _generate_stock_prices(chance: random.Random) -> list[tuple]:
    """Generate prices where returns of C0 to C11 correlate strongly only between neighbours."""
    shocks = [[chance.gauss(0, 0.01) for _ in range(70)] for _ in range(30)]
    returns = {
        f"C{n}": [sum(day) for day in zip(*shocks[n : n + 8])] for n in range(12)
    }
    returns |= {symbol: chance.choice(shocks[20:23]) for symbol in SYMBOLS}
    returns |= {
        "flat": [0.0] * 70,
        "level": [0.0] * 70,
        "rising": [0.01] * 30,
        "single": [0.0],
    }
    rows = [
        ("even", f"2024-09-0{n}", price)
        for n, price in enumerate([4.0, 4, 2, 4, 2, 8, 4], 1)
    ]
    for symbol, daily_returns in returns.items():
        price = 100.0
        for day_offset, daily_return in enumerate(daily_returns):
            price *= 1 + daily_return
            day = (date(2024, 8, 27) + timedelta(days=day_offset)).isoformat()
            raw_date = chance.choice(
                [day] * 90 + [f" {day}", f"{day}\n", "2024-09-31", "2024-9-1", ""]
            )
            rows.append((symbol, raw_date, price))
            if chance.random() < 0.05:
                rows.append(
                    (
                        symbol,
                        raw_date,
                        chance.choice([*SPECIAL_VALUES, -1.0, price * 1.001]),
                    )
                )
    return [
        (index, day, symbol, price) for index, (symbol, day, price) in enumerate(rows)
    ]


def _generate_prior_writes(chance: random.Random) -> list[tuple]:
    rows = []
    for batch_id in range(300):
        start = _generate_timestamps(chance)[1] // 1500 * 1500
        means = (
            chance.choice([None, Decimal(chance.randrange(10**8)) / 10**6])
            for _ in range(2)
        )
        window = (at(start), at(start + chance.choice([900, 900, 1800])))
        rows.append(
            (
                chance.choice(SENSORS),
                *window,
                *means,
                chance.choice([None, 200]),
                batch_id,
            )
        )
    return rows + rows[:50]
