"""Tests for the streaming service and its connectors, using a fake broker and store."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedloom.live.service import live_progress_report, run_service, start_window_jobs
from feedloom.market.aggregates import MARKET_ORDER_AGG
from feedloom.schemas import MARKET_TOPIC, SENSOR_TOPIC
from feedloom.sensors.averages import SENSOR_AVERAGES
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.wide_column import EMPTY_KEY, NULL_KEY, WideColumnTable
from feedloom.sources.tables import table_path
from feedloom.sources.topics import KafkaTopics, RecordedTopics
from feedloom.streaming.progress import STREAM_PROGRESS
from tests.connectors import FakeConnector
from tests.support import (
    NOON,
    at,
    collect_sorted_dicts,
    create_df,
    order_message,
    collect_sorted_rows,
    sensor_message,
    stored_rows,
)

# Placeholder address; the tests never connect to it.
BOOTSTRAP_SERVERS = "broker.invalid:9092"


def get_recorded_topic_paths(data_dir: str) -> dict[str, str]:
    tables = {SENSOR_TOPIC: "sensor_topic", MARKET_TOPIC: "market_topic"}
    return {topic: table_path(data_dir, name) for topic, name in tables.items()}


def get_window_tables(spark, base_dir) -> list[KeyedTable]:
    layouts = (SENSOR_AVERAGES, MARKET_ORDER_AGG)
    return [KeyedTable.under(spark, str(base_dir), layout) for layout in layouts]


def test_kafka_read_assigns_partitions_and_starts_at_earliest_offset(spark, tmp_path):
    connector = FakeConnector(
        spark, tmp_path, [(b"key", b"value", "prices", 1, 7, at(NOON), 0)]
    )
    records_df = KafkaTopics(
        spark, BOOTSTRAP_SERVERS, {"minPartitions": "5"}, connector.name
    ).read("prices", [0, 1])
    assert collect_sorted_rows(records_df) == [
        (7, 1, "prices", b"key", b"value", at(NOON), 0)
    ]
    assert connector.options() == {
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "assign": '{"prices": [0, 1]}',
        "startingoffsets": "earliest",
        "minpartitions": "5",
    }


def test_kafka_write_sets_partition_and_returns_record_count(spark, tmp_path):
    connector = FakeConnector(spark, tmp_path)
    schema = (
        "topic string, partition_no int, record_key string, payload string, line_no int"
    )
    records_df = create_df(spark, schema, [("prices", 1, "key", "value", 9)])
    assert (
        KafkaTopics(spark, BOOTSTRAP_SERVERS, connector=connector.name)
        .write(records_df)
        .count
        == 1
    )
    assert connector.received().to_pylist() == [
        {"topic": "prices", "partition": 1, "key": b"key", "value": b"value"}
    ]


def test_service_streams_from_kafka_to_wide_column_store(spark, tmp_path):
    payloads = [
        sensor_message("", NOON),
        order_message(None),
        sensor_message("b", NOON + 600),
    ]
    records = [
        (None, payload.encode(), "any", 0, n, at(NOON), 0)
        for n, payload in enumerate(payloads)
    ]
    broker = KafkaTopics(
        spark, BOOTSTRAP_SERVERS, connector=FakeConnector(spark, tmp_path, records).name
    )
    sensor_store = FakeConnector(spark, tmp_path)
    market_store = FakeConnector(spark, tmp_path)
    sensor_table = WideColumnTable("results", SENSOR_AVERAGES, sensor_store.name)
    market_table = WideColumnTable("results", MARKET_ORDER_AGG, market_store.name)
    with start_window_jobs(
        broker, sensor_table, market_table, str(tmp_path), "1 second"
    ) as job:
        job.catch_up()
    window = (at(NOON - 600), at(NOON + 300))
    assert collect_sorted_rows(sensor_store.received()) == [
        (EMPTY_KEY, *window, 20, 60, 200, None, None)
    ]
    assert (NULL_KEY, "limit", *window, 10, 10, 10, 5, 5, 5, 1) in collect_sorted_rows(
        market_store.received()
    )
    assert sensor_store.options() == {"keyspace": "results", "table": "sensor_averages"}


def test_failed_write_is_recorded_and_stops_all_streams(spark, tmp_path, awkward_dir):
    class FailingSink:
        def upsert(self, df):
            raise ConnectionError("the store is down")

    paths, (sensor_table, _) = get_recorded_topic_paths(awkward_dir), get_window_tables(
        spark, tmp_path
    )
    with pytest.raises(StreamingQueryException, match="the store is down"):
        run_service(
            spark,
            RecordedTopics(spark, paths),
            sensor_table,
            FailingSink(),
            str(tmp_path),
        )
    assert spark.streams.active == []
    progress_df = KeyedTable.under(spark, str(tmp_path), STREAM_PROGRESS).read()
    failures_df = progress_df.filter("failed_writes > 0").select(
        "stream_name", "batch_id"
    )
    assert collect_sorted_rows(failures_df) == [("market-orders-agg", 0)]


def test_progress_report_counts_all_input_records(spark, awkward_dir):
    report_df = live_progress_report(spark, awkward_dir)
    batches_df = report_df.filter("stream_name = 'market-orders-agg'").drop(
        "stream_name", "run_id"
    )
    data_batch, no_data_batch = collect_sorted_dicts(batches_df)
    assert data_batch["input_rows"] == len(stored_rows(awkward_dir, "market_topic"))
    assert data_batch["backlog_records"] == no_data_batch["input_rows"] == 0
    assert data_batch["watermark_time"] < no_data_batch["watermark_time"]
    assert data_batch["state_rows"] > no_data_batch["state_rows"] > 0
    assert report_df.select("stream_name").distinct().count() == 3


def test_source_error_is_recorded_but_not_counted_as_failed_write(
    spark, tmp_path, awkward_dir
):
    class FailingSource(RecordedTopics):
        def stream(self, topic):
            failing_payload = F.expr(
                f"if(topic = '{MARKET_TOPIC}', raise_error('garbled'), payload)"
            )
            records_df = super().stream(topic).withColumn("topic", F.lit(topic))
            return records_df.withColumn("payload", failing_payload)

    topics = FailingSource(spark, get_recorded_topic_paths(awkward_dir))
    with pytest.raises(StreamingQueryException, match="garbled"):
        run_service(spark, topics, *get_window_tables(spark, tmp_path), str(tmp_path))
    progress_df = KeyedTable.under(spark, str(tmp_path), STREAM_PROGRESS).read()
    errors_df = progress_df.filter("error LIKE '%garbled%'").select(
        "stream_name", "failed_writes"
    )
    assert collect_sorted_rows(errors_df) == [("market-orders-agg", 0)]


def test_default_trigger_interval_is_three_minutes(spark, tmp_path, awkward_dir):
    intervals_ms = []

    def capture_intervals(job) -> bool:
        intervals_ms[:] = [
            query._jsq.streamingQuery().trigger().intervalMs() for query in job.queries
        ]
        return all(query.lastProgress is not None for query in job.queries)

    topics = RecordedTopics(spark, get_recorded_topic_paths(awkward_dir))
    tables = get_window_tables(spark, tmp_path)
    run_service(spark, topics, *tables, str(tmp_path), stop_when=capture_intervals)
    assert intervals_ms == [180_000] * 3 and spark.streams.active == []
