"""Keyed result tables with upsert semantics.

Jobs can write to any ``KeyedSink``. Upserts are idempotent, so a micro-batch that is retried after
a failure takes effect exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.folders import Folder
from feedloom.functions.times import utc_date
from feedloom.operators.latest import get_latest_records
from feedloom.sinks.files import draft_in
from feedloom.sources.tables import create_empty_df

_WRITE_PREFIX = "write_no="
_COMPACTED = "_COMPACTED"


@dataclass(frozen=True)
class Layout:
    """A table's name and its key and value columns, with their SQL types.

    A table with ``start_time`` in its key is windowed and is partitioned by that column's UTC date.
    Within a partition, a write stores each series in a single file, latest window first.
    """

    name: str
    key: Mapping[str, str]
    values: Mapping[str, str]

    @property
    def columns(self) -> dict[str, str]:
        return {**self.key, **self.values}

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def holds_windows(self) -> bool:
        return "start_time" in self.key

    @property
    def series(self) -> list[str]:
        """The key columns, excluding the window bounds."""
        return [name for name in self.key if name not in ("start_time", "end_time")]

    def with_values(self, **values: str) -> Layout:
        """Return a copy with value columns added or their types overridden."""
        return replace(self, values={**self.values, **values})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to their declared types."""
        casts = (
            f"cast(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts)

    def sort_order(self) -> list[Column]:
        return [
            F.desc(name) if name == "start_time" else F.asc(name) for name in self.key
        ]


class KeyedSink(Protocol):
    """A sink that supports upserts by key."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""


class KeyedTable:
    """A merge-on-read Parquet table with one directory per write and last-write-wins semantics.

    The cost of an upsert depends on its input size, not the table size. Reads deduplicate by key
    with one aggregation, which ``compact`` eliminates. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, table_schema: Layout) -> None:
        self.spark = spark
        self.path = path
        self.layout = table_schema

    @classmethod
    def under(
        cls, spark: SparkSession, base_dir: str, table_schema: Layout
    ) -> KeyedTable:
        """Return the table at ``<base_dir>/<table name>``."""
        return cls(spark, f"{base_dir}/{table_schema.name}", table_schema)

    def writes(self) -> list[int]:
        """Return the sequence numbers of all writes. Numbering starts at 1."""
        return Folder(self.spark, self.path).numbers(_WRITE_PREFIX)

    def last_write(self) -> int:
        return max(self.writes(), default=0)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique; empty input is a no-op."""
        conformed_df = self.layout.conform(df)
        if self.layout.holds_windows:
            conformed_df = conformed_df.repartition(
                utc_date(F.col("start_time")), *self.layout.series
            )
        self._write(conformed_df)

    def replace_all(self, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot, clustered by key. Earlier writes are no longer read."""
        conformed_df = self.layout.conform(df)
        self._write(
            conformed_df.repartitionByRange(*self.layout.sort_order()), is_whole=True
        )

    def compact(self, above: int = 1) -> None:
        """Rewrite the table with one row per key if it has more than ``above`` active writes.

        Earlier write directories can then be expired.
        """
        if len(self._live_writes()) > above:
            self.replace_all(self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_writes = self._live_writes()
        if len(active_writes) <= 1:
            return self._read(active_writes).drop("write_no")
        return self._resolve(self._read(active_writes))

    def history(self) -> DataFrame:
        """Return all row versions from the last compaction onward, with their ``write_no``."""
        return self._read(self._live_writes())

    def read_changes(self, since_write: int) -> DataFrame:
        """Return the current rows with their change type since ``since_write``.

        ``action`` is 'inserted', 'replaced' or 'kept'. The write must not predate a compaction.
        """
        action = F.expr(f"""CASE WHEN min(write_no) > {since_write} THEN 'inserted'
                     WHEN max(write_no) > {since_write} THEN 'replaced'
                     ELSE 'kept' END AS action""")
        return self._resolve(self.history(), action)

    def _resolve(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return get_latest_records(
            df, [*self.layout.key], ["write_no"], [*self.layout.values], extra_aggs
        )

    def _folder(self, write_no: int) -> str:
        return f"{self.path}/{_WRITE_PREFIX}{write_no}"

    def _live_writes(self) -> list[int]:
        table_dir = Folder(self.spark, self.path)
        writes = self.writes()
        for snapshot_no in reversed(table_dir.numbers(_COMPACTED)):
            if Folder(self.spark, f"{self._folder(snapshot_no)}/{_COMPACTED}").exists():
                return [write_no for write_no in writes if write_no >= snapshot_no]
        return writes

    def _read(self, writes: list[int]) -> DataFrame:
        schema = f"{self.layout.schema}, write_no bigint"
        if not writes:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, writes)).select(
            *self.layout.columns, "write_no"
        )

    def _write(self, df: DataFrame, is_whole: bool = False) -> None:
        partition_cols = (
            {"start_date": utc_date(F.col("start_time"))}
            if self.layout.holds_windows
            else {}
        )
        sorted_df = df.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, *self.layout.sort_order()
        )
        with draft_in(self.spark, self.path) as staging_dir:
            sorted_df.write.mode("append").partitionBy(*partition_cols).parquet(
                staging_dir.path
            )
            write_no = self.last_write() + 1
            if is_whole:
                # The marker inside the write is authoritative; the table-level one points to it.
                Folder(self.spark, f"{staging_dir.path}/{_COMPACTED}").create()
                Folder(self.spark, f"{self.path}/{_COMPACTED}{write_no}").create()
            if is_whole or self._holds_rows(staging_dir):
                staging_dir.publish_as(Folder(self.spark, self._folder(write_no)))

    def _holds_rows(self, staging_dir: Folder) -> bool:
        """Check staged files for rows to avoid recomputing the batch. At most one can be empty."""
        paths = [
            f"{staging_dir.path}/{name}"
            for name in staging_dir.names()
            if name[0] not in "_."
        ]
        if len(paths) != 1 or self.layout.holds_windows:
            return bool(paths)
        return not self.spark.read.schema(self.layout.schema).parquet(*paths).isEmpty()


@dataclass(frozen=True)
class CompactingSink:
    """A sink that compacts its table whenever it has more than ``max_writes`` active writes."""

    table: KeyedTable
    max_writes: int

    def upsert(self, df: DataFrame) -> None:
        self.table.upsert(df)
        self.table.compact(above=self.max_writes)


class QueryableSink:
    """A sink that exposes its table as a temporary view, refreshed after each upsert."""

    def __init__(self, table: KeyedTable, view_name: str) -> None:
        self._table, self._view = table, view_name
        self._refresh()

    def upsert(self, df: DataFrame) -> None:
        self._table.upsert(df)
        self._refresh()

    def _refresh(self) -> None:
        self._table.read().createOrReplaceTempView(self._view)
