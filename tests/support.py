"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.schemas import TABLES
from feedloom.sources.tables import stream_parquet

# 2024-11-02 12:00:00 UTC
NOON = 1_730_548_800


def at(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all standard tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def has_event_time(row: Mapping) -> bool:
    upper_bound = datetime(2200, 1, 1, tzinfo=UTC).timestamp()
    return row["epoch_seconds"] is not None and 0 <= row["epoch_seconds"] < upper_bound


def sensor_message(
    sensor: str = "probe-1", seconds: object = NOON, **members: object
) -> str:
    defaults = {"photosensor": "800.5", "radiation_level": "200", "humidity": "60.0"}
    message = {
        "sensor_uuid": sensor,
        **defaults,
        "ambient_temperature": "20.0",
        "timestamp": seconds,
    }
    return json.dumps(message | members, separators=(",", ":"), ensure_ascii=False)


def order_message(
    symbol: str | None = "Acme", seconds: object = NOON, **members: object
) -> str:
    defaults = {
        "bid_price": 10.0,
        "order_quantity": 5,
        "symbol": symbol,
        "timestamp": seconds,
    }
    return json.dumps(
        defaults | {"trade_type": "limit"} | members, separators=(",", ":")
    )


def records(
    payloads: Iterable[str | bytes | None], first_offset: int = 0, **columns
) -> list[dict]:
    """Build broker records with the given payloads at consecutive offsets."""
    defaults = {
        "partition_no": 0,
        "topic": "test",
        "arrived_at": at(NOON),
        "timestamp_type": 0,
    }
    return [
        {**defaults, **columns, "record_offset": offset, "payload": _as_bytes(payload)}
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_reading(reading_id: int, sensor: str, seconds: int, **columns: object) -> dict:
    defaults = {"photosensor": 800.0, "radiation_level": 200.0, "humidity": 60.0}
    key_fields = {
        "reading_id": reading_id,
        "sensor_uuid": sensor,
        "epoch_seconds": seconds,
    }
    return {
        **key_fields,
        **defaults,
        "ambient_temperature": 20.0,
        "arrived_at": at(NOON),
        **columns,
    }


class StreamInputDir:
    """A Parquet streaming source directory that tests can append rows to."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str) -> None:
        self._spark = spark
        self._folder = folder / "inbox"
        self._schema = schema
        self._folder.mkdir()

    def deliver(self, rows: Iterable[Mapping | Sequence]) -> DataFrame:
        file_index = len(list(self._folder.iterdir()))
        staging_path = self._folder / f"_{file_index}"
        pq.write_table(create_arrow_table(self._schema, rows), staging_path)
        staging_path.rename(self._folder / f"{file_index}.parquet")
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, str(self._folder), self._schema)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement).arrow())


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Timestamps are in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sorted(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_dicts(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_sorted_rows(df)]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sorted(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_key, [
            f"{v + 0.0:.6e}" if isinstance(v, float) else "" for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return found == wanted


def _as_bytes(payload: str | bytes | None) -> bytes | None:
    return payload.encode() if isinstance(payload, str) else payload
