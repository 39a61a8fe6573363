"""Replay recorded traffic to a streaming job in arrival order, split into deliveries.

A backlog is processed as a single batch, so it never produces late data. A replay advances the
watermark between deliveries, which exercises late rows, restarts and failed writes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.folders import Folder
from feedloom.schemas import RAW_TABLES
from feedloom.sinks.keyed import KeyedSink, KeyedTable
from feedloom.sources.tables import (
    read_for_decoding,
    read_table,
    stream_parquet,
    table_path,
)
from feedloom.streaming.backlog import state_sized_for
from feedloom.streaming.jobs import Job
from feedloom.workspace import create_owned_work_folder, create_work_folder

# Default delivery cutoffs for a day of traffic: every six hours, falling inside a window.
DEFAULT_CUTS = (
    datetime(2024, 11, 2, 18, 7, tzinfo=UTC),
    datetime(2024, 11, 3, 0, 7, tzinfo=UTC),
    datetime(2024, 11, 3, 6, 7, tzinfo=UTC),
)

# Input sorted by arrival yields few files per delivery; small row groups keep reads parallel.
_ROW_GROUP_BYTES = 4 * 1024**2


class Replay:
    """Stage rows as deliveries 1 to ``deliveries`` and publish them to an inbox one at a time."""

    def __init__(
        self,
        rows: DataFrame,
        delivery_no: Column,
        deliveries: int,
        columns: Sequence[str] = ("*",),
    ) -> None:
        self._spark = rows.sparkSession
        self._deliveries = deliveries
        self._schema = rows.select(*columns).schema
        self._waiting = create_owned_work_folder(self._spark, "deliveries")
        self._inbox = create_work_folder(self._spark, "inbox")
        self.delivery_no = 0
        writer = rows.select(*columns, delivery_no.alias("delivery")).write.partitionBy(
            "delivery"
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            self._waiting.path, "append"
        )

    @property
    def location(self) -> str:
        """Glob pattern matching the Parquet tables delivered so far."""
        return f"{self._inbox}/*.parquet"

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, self.location, self._schema)

    def deliveries(self) -> Iterator[int]:
        """Atomically move each remaining delivery into the inbox and yield its number."""
        while self.delivery_no < self._deliveries:
            self.delivery_no += 1
            partition_dir = f"delivery={self.delivery_no}"
            if partition_dir in self._waiting.names():
                target = Folder(
                    self._spark, f"{self._inbox}/{self.delivery_no}.parquet"
                )
                self._waiting.publish_child(partition_dir, target)
            yield self.delivery_no

    def feed(self, job: Job) -> None:
        """Have a running job process the inbox and each remaining delivery, then stop it."""
        with job:
            if self.delivery_no:
                job.catch_up()
            for _ in self.deliveries():
                job.catch_up()


@contextmanager
def replay_by_arrival(
    spark: SparkSession,
    data_dir: str,
    table: str,
    cuts: Sequence[datetime],
    columns: Sequence[str] = ("*",),
    arrival: str = "arrived_at",
) -> Iterator[Replay]:
    """Replay a standard table split by ``arrival``; rows on a cutoff go to the later delivery."""
    read_fn = read_for_decoding if table in RAW_TABLES else read_table
    delivery_no = sum(
        ((F.col(arrival) >= cutoff).cast("int") for cutoff in cuts), F.lit(1)
    )
    replay = Replay(
        read_fn(spark, data_dir, table), delivery_no, len(cuts) + 1, columns
    )
    with state_sized_for(spark, table_path(data_dir, table)):
        yield replay


@dataclass(frozen=True)
class DeliveryTaggingSink:
    """A sink that tags each row with the replay's current delivery number in ``column``."""

    sink: KeyedSink
    replay: Replay
    column: str = "delivery_no"

    def upsert(self, rows: DataFrame) -> None:
        self.sink.upsert(rows.withColumn(self.column, F.lit(self.replay.delivery_no)))


@dataclass
class CrashAfterWriteSink:
    """A sink for recovery testing that fails once, after a write but before the batch commits."""

    table: KeyedTable
    replay: Replay
    failing_delivery: int
    has_crashed: bool = False

    def upsert(self, rows: DataFrame) -> None:
        previous_write = self.table.last_write()
        self.table.upsert(rows)
        should_crash = (
            self.replay.delivery_no == self.failing_delivery and not self.has_crashed
        )
        if should_crash and self.table.last_write() > previous_write:
            self.has_crashed = True
            raise ConnectionError(
                "recovery drill: failing between a write and its record"
            )
