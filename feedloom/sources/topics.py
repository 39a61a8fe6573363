"""Topic backends: a Kafka broker, a Parquet table that emulates one, and recorded traffic.

All backends use the columns of ``schemas.BROKER_RECORD``, so a job runs unchanged against any of
them. Reads start at the earliest offset and do not commit offsets; progress is tracked only in a
streaming query's checkpoint.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedloom.folders import Folder
from feedloom.schemas import BROKER_RECORD
from feedloom.sinks.files import new_folder, read_batches
from feedloom.sources.tables import repartition_if_small, stream_parquet

# Maps record column names to those used by Spark's Kafka connector.
_KAFKA_COLUMN_NAMES = {
    "record_offset": "offset",
    "partition_no": "partition",
    "topic": "topic",
    "record_key": "key",
    "payload": "value",
    "arrived_at": "timestamp",
    "timestamp_type": "timestampType",
}
_PRODUCER_COLUMNS = ("topic", "partition_no", "record_key", "payload")

DEFAULT_PARTITIONS = 4


@dataclass(frozen=True)
class WriteResult:
    """The records and record count of an acknowledged write."""

    records: DataFrame
    count: int


class TopicSource(Protocol):
    """Read-only access to topics."""

    def read(self, topic: str, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read all available records from the given partitions (all partitions by default)."""

    def stream(self, topic: str) -> DataFrame:
        """Read the topic as a streaming DataFrame."""


class Topics(TopicSource, Protocol):
    """Read and append access to topics."""

    def write(self, df: DataFrame, batch_name: str | None = None) -> WriteResult:
        """Append records, raising on failure. ``batch_name`` identifies the write across retries.

        ``topic`` and ``payload`` are required; ``record_key`` and ``partition_no`` are optional.
        """


@dataclass(frozen=True)
class RecordedTopics:
    """A source of recorded traffic. ``paths`` maps each topic to a Parquet table of its records."""

    spark: SparkSession
    paths: Mapping[str, str]

    def read(self, topic: str, partitions: Sequence[int] | None = None) -> DataFrame:
        df = self.spark.read.schema(BROKER_RECORD).parquet(self.paths[topic])
        return repartition_if_small(
            filter_partitions(df, partitions), self.paths[topic]
        )

    def stream(self, topic: str) -> DataFrame:
        df = stream_parquet(self.spark, self.paths[topic], BROKER_RECORD)
        return repartition_if_small(df, self.paths[topic])


@dataclass(frozen=True)
class TopicTable:
    """Parquet-backed topics, partitioned by batch, topic and partition number.

    Records without a partition are distributed over ``partitions`` by key hash, or round-robin if
    they have no key. Records without an offset get a unique one above all earlier offsets. Offsets
    are not contiguous, so tasks can assign them independently. They increase with ``arrived_at``
    if that column is present, which requires sorting the batch.

    Writes of a named batch are idempotent. Concurrent writers are not supported.

    Additional input columns are also stored. ``extra_columns`` is a DDL string declaring those
    that reads should return, e.g. ``"message_id bigint"``.
    """

    spark: SparkSession
    path: str
    extra_columns: str = ""
    partitions: int = DEFAULT_PARTITIONS

    def read(self, topic: str, partitions: Sequence[int] | None = None) -> DataFrame:
        df = read_batches(self.spark, self.path, self._schema()).filter(
            F.col("topic") == topic
        )
        return filter_partitions(df, partitions)

    def stream(self, topic: str) -> DataFrame:
        table_dir = Folder(self.spark, self.path)
        if not table_dir.exists():
            table_dir.create()
        df = stream_parquet(self.spark, self.path, self._schema())
        return df.filter(F.col("topic") == topic).drop("batch")

    def write(self, df: DataFrame, batch_name: str | None = None) -> WriteResult:
        batch_dir = Folder(
            self.spark, f"{self.path}/batch={batch_name or uuid.uuid4()}"
        )
        offsets_dir = Folder(self.spark, f"{self.path}/_offsets")
        output_df = self._placed(
            _cast_to_binary(df), max(offsets_dir.numbers(), default=-1) + 1
        )
        reader = self.spark.read.schema(output_df.schema)
        if batch_dir.exists():
            return WriteResult(
                existing_df := reader.parquet(batch_dir.path), existing_df.count()
            )
        with new_folder(self.spark, batch_dir.path) as staging_path:
            output_df.write.mode("append").partitionBy("topic", "partition_no").parquet(
                staging_path
            )
            count, max_offset = (
                reader.parquet(staging_path)
                .agg(F.count("*"), F.max("record_offset"))
                .first()
            )
            if max_offset is not None:
                # Save the high-water mark before publishing, so a failure can only skip offsets.
                Folder(self.spark, f"{offsets_dir.path}/{max_offset}").create()
        return WriteResult(reader.parquet(batch_dir.path), count)

    def _placed(self, df: DataFrame, start_offset: int) -> DataFrame:
        if "record_offset" not in df.columns:
            if "arrived_at" in df.columns:
                df = df.orderBy("arrived_at", F.xxhash64(*df.columns))
            offset = F.monotonically_increasing_id() + start_offset
            df = df.withColumn("record_offset", offset)
        if "partition_no" in df.columns:
            return df
        hash_or_offset = F.nvl2("record_key", F.xxhash64("record_key"), "record_offset")
        partition = F.pmod(hash_or_offset, F.lit(self.partitions)).cast("int")
        return df.withColumn("partition_no", partition)

    def _schema(self) -> str:
        base_schema = (
            "record_offset bigint, record_key binary, payload binary, arrived_at timestamp, "
            "timestamp_type int, batch string, topic string, partition_no int"
        )
        return (
            f"{self.extra_columns}, {base_schema}"
            if self.extra_columns
            else base_schema
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics with at-least-once delivery. Requires the ``spark-sql-kafka`` package.

    A stream's first batch reads all retained records, so none are treated as late. Setting
    ``maxOffsetsPerTrigger`` limits the batch size, but a partition that is read ahead of the others
    then advances the watermark past their records. Increase the job's watermark delay accordingly.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self, topic: str, partitions: Sequence[int] | None = None) -> DataFrame:
        reader = self.spark.read.format(self.connector)
        return _rename_kafka_columns(
            reader.options(**self._read_options(topic, partitions)).load()
        )

    def stream(self, topic: str) -> DataFrame:
        reader = self.spark.readStream.format(self.connector)
        return _rename_kafka_columns(
            reader.options(**self._read_options(topic, None)).load()
        )

    def write(self, df: DataFrame, batch_name: str | None = None) -> WriteResult:
        observation, df = Observation(), _cast_to_binary(df)
        kafka_cols = [
            F.col(c).alias(_KAFKA_COLUMN_NAMES[c])
            for c in _PRODUCER_COLUMNS
            if c in df.columns
        ]
        writer = (
            df.select(*kafka_cols)
            .observe(observation, F.count("*").alias("records"))
            .write
        )
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        writer.format(self.connector).options(**options).mode("append").save()
        return WriteResult(df, observation.get["records"])

    def _read_options(
        self, topic: str, partitions: Sequence[int] | None
    ) -> dict[str, str]:
        if partitions is None:
            subscription = {"subscribe": topic}
        else:
            subscription = {"assign": json.dumps({topic: list(partitions)})}
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            # Split partitions by offset range so that a skewed one is read by multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return {**defaults, **subscription, **self.options}


def filter_partitions(df: DataFrame, partitions: Sequence[int] | None) -> DataFrame:
    """Filter records to the given topic partitions, or keep all if ``partitions`` is None."""
    if partitions is None:
        return df
    return df.filter(F.col("partition_no").isin(*partitions))


def _cast_to_binary(df: DataFrame) -> DataFrame:
    key = F.col("record_key") if "record_key" in df.columns else F.lit(None)
    return df.withColumns(
        {"record_key": key.cast("binary"), "payload": F.col("payload").cast("binary")}
    )


def _rename_kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(
            F.col(kafka_name).alias(name)
            for name, kafka_name in _KAFKA_COLUMN_NAMES.items()
        )
    )
