"""Publish wide-format price files as one keyed record per date and symbol."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.joins import broadcast_if_small
from feedloom.operators.ordering import number_rows
from feedloom.prices import wire
from feedloom.prices.files import bad_lines, validate_lines, unpivot_prices
from feedloom.prices.replay import replay_prices
from feedloom.schemas import PRICE_TOPIC
from feedloom.sinks.files import read_batches, write_batch, write_table
from feedloom.sinks.receipts import Receipt
from feedloom.sources.lines import (
    file_id_type,
    add_line_numbers,
    read_lines,
    stream_lines,
)
from feedloom.sources.tables import read_for_decoding, read_table, table_path
from feedloom.sources.topics import Topics, TopicTable, WriteResult
from feedloom.streaming.jobs import UNTIL_DRAINED, Stream, batch_name
from feedloom.streaming.replay import Replay
from feedloom.topics.maintenance import compact
from feedloom.topics.routing import Routing
from feedloom.workspace import materialize, create_work_folder

# Lineage columns stored in a topic table to trace each published record to its source line.
SOURCE_COLUMNS = "file_id bigint, line_no bigint, price_date string, price double"

_FILE_COUNTS_SCHEMA = (
    "run_no int, data_lines bigint, bad_lines bigint, records_written bigint"
)


class BadLineError(ValueError):
    """Raised on an invalid line in stop-on-error mode, with its file ID and line number."""


@dataclass(frozen=True)
class Publisher:
    """Publishes price files to ``topic`` and writes invalid lines to ``quarantine``.

    Methods accept any file location supported by ``sources.lines``. With ``stop_on_error``,
    an invalid line in any file fails the run before any record is published.
    """

    spark: SparkSession
    topics: Topics
    quarantine: str
    topic: str = PRICE_TOPIC
    routing: Routing = wire.PRICE_ROUTING
    symbols: Sequence[str] = wire.FILE_SYMBOLS
    stop_on_error: bool = False

    def publish(self, location: str, in_order: bool = False) -> Receipt:
        """Publish all files. Records are unordered by default to avoid a sort.

        For topic tables, ``in_order`` assigns contiguous offsets in file and line order.
        """
        return self.publish_lines(read_lines(self.spark, location), in_order)

    def publish_lines(self, lines: DataFrame, in_order: bool = False) -> Receipt:
        """Publish files that have already been read as numbered lines. See ``publish``."""
        write_result, rejected_lines = self._send(lines, in_order=in_order)
        return Receipt(self.topic, write_result.count, rejected_lines.count()).logged()

    def publish_and_replay(self, location: str) -> DataFrame:
        """Publish in order, replay the topic, and verify that every record can be decoded."""
        initial_count = self._stored_records().count()
        receipt = self.publish(location, in_order=True)
        prices = wire.decode_prices(self._stored_records())
        columns = ("partition_no", "record_offset", "symbol", "price_date", "price")
        replayed = materialize(prices.select(*columns), "replayed")
        if (new_count := replayed.count() - initial_count) != receipt.written:
            raise RuntimeError(
                f"wrote {receipt.written} records, but {new_count} came back"
            )
        return replayed

    def publish_new_files(
        self, location: str, receipts_path: str, checkpoint: str
    ) -> None:
        """Publish files not yet processed under this checkpoint and write a receipt per file.

        A failed run is completed by the next one. A run with no new files writes nothing
        and does not increment ``run_no``.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            lines = add_line_numbers(batch_df)
            batch = batch_name(batch_df, batch_id)
            write_result, rejected_lines = self._send(lines, batch)
            counts = _counts_by_file(lines, rejected_lines, write_result.records)
            write_batch(
                counts.withColumn("run_no", F.lit(batch_id + 1)), receipts_path, batch
            )

        config = Stream("price-publisher", checkpoint, UNTIL_DRAINED)
        config.for_each_batch(stream_lines(self.spark, location), publish_batch).wait()

    def _send(
        self, lines: DataFrame, batch: str | None = None, in_order: bool = False
    ) -> tuple[WriteResult, DataFrame]:
        """Publish valid lines, quarantine the rest, and return the write result and rejects."""
        validated = validate_lines(lines, self.symbols)
        if self.stop_on_error and (
            row := bad_lines(validated).orderBy("file_id", "line_no").first()
        ):
            raise BadLineError(f"file {row.file_id}, line {row.line_no}: {row.reason}")
        partition = self.routing.partition_of(F.col("symbol"))
        prices = unpivot_prices(validated, self.symbols).withColumn(
            "partition_no", partition
        )
        if in_order:
            prices = self._with_offsets(prices)
        records = prices.withColumns(
            {"topic": F.lit(self.topic), "payload": wire.encode_price_payload()}
        )
        write_result = self.topics.write(
            records.withColumnRenamed("symbol", "record_key"), batch
        )
        return write_result, write_batch(bad_lines(validated), self.quarantine, batch)

    def _stored_records(self) -> DataFrame:
        return self.topics.read(self.topic, range(self.routing.partitions))

    def _with_offsets(self, prices: DataFrame) -> DataFrame:
        """Assign offsets within each partition, continuing from its last stored offset."""
        next_offset = F.expr("max(record_offset) + 1 AS next_offset")
        # Safe to broadcast: at most one row per topic partition.
        next_offsets = F.broadcast(
            self._stored_records().groupBy("partition_no").agg(next_offset)
        )
        sort_columns = ["partition_no", "file_id", "line_no", "symbol"]
        return (
            number_rows(prices, sort_columns, {"position": ["partition_no"]})
            .join(next_offsets, "partition_no", "left")
            .withColumn("record_offset", F.expr("nvl(next_offset, 0) + position"))
            .drop("next_offset", "position")
        )


def read_receipts(spark: SparkSession, location: str, receipts_path: str) -> DataFrame:
    """Read the receipts written by ``publish_new_files`` for the files at ``location``."""
    return read_batches(
        spark, receipts_path, f"file_id {file_id_type(location)}, {_FILE_COUNTS_SCHEMA}"
    )


def _counts_by_file(
    lines: DataFrame, rejected_lines: DataFrame, records: DataFrame
) -> DataFrame:
    """Count data lines, quarantined lines and published records per file."""
    return (
        lines.selectExpr("file_id", "if(line_no = 1, 'header', 'line') AS kind")
        .union(rejected_lines.selectExpr("file_id", "'bad line'"))
        .union(records.selectExpr("file_id", "'record'"))
        .groupBy("file_id")
        .agg(
            F.expr("count_if(kind = 'line') AS data_lines"),
            F.expr("count_if(kind = 'bad line') AS bad_lines"),
            F.expr("count_if(kind = 'record') AS records_written"),
        )
    )


def _create_publisher(spark: SparkSession, work_dir: str) -> Publisher:
    topics = TopicTable(spark, f"{work_dir}/topics", SOURCE_COLUMNS)
    return Publisher(spark, topics, f"{work_dir}/quarantine")


def _assign_file_half(lines: DataFrame) -> Column:
    """Return a column that is 1 for lines in the first half of the files (rounded up), else 2."""
    files = number_rows(lines.select("file_id").distinct(), ["file_id"], {"rank": []})
    midpoint = files.filter(F.col("rank") == (files.count() - 1) // 2).first()
    return (
        F.when(F.col("file_id") <= midpoint.file_id, 1).otherwise(2)
        if midpoint
        else F.lit(1)
    )


def price_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price files, partitioned by symbol, and return the topic's records."""
    publisher = _create_publisher(spark, create_work_folder(spark, "price-publish"))
    publisher.publish(table_path(data_dir, "price_lines"))
    return publisher.topics.read(PRICE_TOPIC).selectExpr(
        "file_id",
        "line_no",
        "topic",
        "string(record_key) AS record_key",
        "partition_no",
        "price_date",
        "price",
        "string(payload) AS payload",
    )


def price_publish_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price files with offsets in file order, then replay every price."""
    work_dir = create_work_folder(spark, "price-publish")
    publisher = Publisher(
        spark, TopicTable(spark, f"{work_dir}/topics"), f"{work_dir}/quarantine"
    )
    return publisher.publish_and_replay(table_path(data_dir, "price_lines"))


def price_publish_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish in three runs (half the files, the rest, no new files) and return the receipts."""
    work_dir = create_work_folder(spark, "price-publish")
    publisher = _create_publisher(spark, work_dir)
    receipts_path = f"{work_dir}/receipts"
    checkpoint = f"{work_dir}/checkpoint"
    delivery_no = _assign_file_half(read_table(spark, data_dir, "price_lines"))
    replay = Replay(
        read_for_decoding(spark, data_dir, "price_lines"), delivery_no, deliveries=3
    )
    for _ in replay.deliveries():
        publisher.publish_new_files(replay.location, receipts_path, checkpoint)
    return read_receipts(spark, replay.location, receipts_path)


def price_publish_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price files in stop-on-error mode, retrying with only valid lines on failure."""
    work_dir = create_work_folder(spark, "price-publish")
    publisher = replace(_create_publisher(spark, work_dir), stop_on_error=True)
    lines = read_for_decoding(spark, data_dir, "price_lines")
    validated = validate_lines(lines)

    def count_records_by_file(alias: str) -> DataFrame:
        return (
            publisher.topics.read(PRICE_TOPIC)
            .groupBy("file_id")
            .agg(F.count("*").alias(alias))
        )

    try:
        publisher.publish_lines(lines)
        failed = False
    except BadLineError:
        failed = True
    first_run_counts = materialize(
        count_records_by_file("records_after_first"), "counts"
    )
    if failed:
        publisher.publish_lines(
            validated.filter("reason IS NULL").select(*lines.columns)
        )

    first_error_aggs = map(
        F.expr, ["min(line_no) AS stop_line_no", "min_by(reason, line_no) AS reason"]
    )
    return (
        read_table(spark, data_dir, "price_lines")
        .select("file_id")
        .distinct()
        .join(
            bad_lines(validated).groupBy("file_id").agg(*first_error_aggs),
            "file_id",
            "left",
        )
        .withColumn("first_failed", F.lit(failed))
        .join(first_run_counts, "file_id", "left")
        .join(count_records_by_file("records_at_end"), "file_id", "left")
        .fillna(0, ["records_after_first", "records_at_end"])
    )


def price_topic_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price files twice, replay the topic, and flag records retained by compaction."""
    work_dir = create_work_folder(spark, "price-lifecycle")
    location = table_path(data_dir, "price_lines")
    topics = TopicTable(spark, f"{work_dir}/topics")
    publisher = Publisher(spark, topics, f"{work_dir}/quarantine")
    publisher.publish(location, in_order=True)
    max_offsets = (
        topics.read(PRICE_TOPIC)
        .groupBy("partition_no")
        .agg(F.max("record_offset").alias("end"))
    )
    first_run_offsets = broadcast_if_small(max_offsets)
    publisher.publish(location, in_order=True)

    join_keys = ["partition_no", "record_offset"]
    compacted = write_table(
        compact(topics.read(PRICE_TOPIC)), f"{work_dir}/compacted", ["partition_no"]
    )
    return (
        replay_prices(topics, quarantine=None)
        .join(first_run_offsets, "partition_no")
        .join(compacted.select(*join_keys, "superseded"), join_keys, "left")
        .selectExpr(
            *join_keys,
            "record_key",
            "symbol",
            "price_date",
            "price",
            "if(record_offset <= end, 1, 2) AS run_no",
            "superseded IS NOT NULL AS kept",
        )
    )
