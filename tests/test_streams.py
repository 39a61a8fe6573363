"""Tests for streaming jobs across restarts, using a new run for each input batch."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.feeds import landing, paths, tracing
from feedloom.market import aggregates, archive, matching
from feedloom.market.wire import decode_orders
from feedloom.prices.publishing import Publisher
from feedloom.prices.replay import PRICES, start_price_upserts
from feedloom.schemas import (
    BROKER_RECORD,
    FEED_MESSAGE,
    MARKET_ORDER,
    PRICE_TOPIC,
    SENSOR_LINE,
    SENSOR_READING,
    SENSOR_TOPIC,
)
from feedloom.sensors import alerts, averages, intake, monitors
from feedloom.sensors.averages import SENSOR_AVERAGES, start_sensor_averages
from feedloom.sensors.lines import serve_line_means
from feedloom.sensors.wire import validate_readings
from feedloom.sinks.files import read_batches
from feedloom.sinks.keyed import KeyedTable
from feedloom.sources.topics import TopicTable
from feedloom.streaming.jobs import (
    ROCKSDB_STATE,
    STATE_STORE,
    UNTIL_DRAINED,
    ZERO_INTERVAL_TRIGGER,
    Stream,
)
from tests.support import (
    NOON,
    StreamInputDir,
    assert_rows_equal,
    at,
    collect_sorted_dicts,
    create_df,
    order_message,
    make_reading,
    records,
    collect_sorted_rows,
    sensor_message,
    stored_rows,
    write_tables,
)


class FailAfterWriteSink:
    def __init__(self, table: KeyedTable) -> None:
        self.table = table

    def upsert(self, df) -> None:
        self.table.upsert(df)
        raise ConnectionError("no acknowledgement")


@pytest.fixture
def drained(tmp_path):
    """Return the checkpoint path and trigger for a job that stops once its input is processed."""
    return f"{tmp_path}/checkpoint", UNTIL_DRAINED


def make_temperature_messages(*pairs: tuple[int, float]) -> list[str]:
    return [
        sensor_message("a", NOON + offset, ambient_temperature=str(t))
        for offset, t in pairs
    ]


def input_rows(job) -> list[int]:
    return [
        sum(batch.numInputRows for batch in query.recentProgress)
        for query in job.queries
    ]


def test_sensor_windows_are_emitted_once_and_ignore_readings_after_closing(
    spark, tmp_path, drained
):
    source = StreamInputDir(spark, tmp_path, BROKER_RECORD)
    table = KeyedTable.under(spark, str(tmp_path), SENSOR_AVERAGES)
    quarantine_path = f"{tmp_path}/bad"

    def run_job(payloads):
        stream_df = source.deliver(records(payloads))
        return start_sensor_averages(stream_df, table, quarantine_path, *drained).wait()

    first_run = run_job([*make_temperature_messages((0, 10), (600, 20)), "junk"])
    second_run = run_job(make_temperature_messages((1, 40), (1200, 0)))
    third_run = run_job([])

    assert [query.name for query in first_run.queries] == [
        "iot-sensor-agg",
        "iot-sensor-quarantine",
    ]
    assert list(map(input_rows, (first_run, second_run, third_run))) == [
        [3, 3],
        [2, 2],
        [0, 0],
    ]
    assert_rows_equal(
        table.history().selectExpr("write_no", "end_time", "double(temp_avg)"),
        [
            (1, at(NOON + 300), 10.0),
            (2, at(NOON + 600), 25.0),
            (2, at(NOON + 900), 70 / 3),
        ],
    )
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path).select("payload", "reason")
    ) == [(b"junk", "not_object")]
    assert spark.conf.get(STATE_STORE, None) is None


def test_invalid_record_fails_sensor_job_without_quarantine(spark, tmp_path, drained):
    stream_df = StreamInputDir(spark, tmp_path, BROKER_RECORD).deliver(
        records([sensor_message(), "junk"])
    )
    table = KeyedTable.under(spark, str(tmp_path), SENSOR_AVERAGES)
    with pytest.raises(
        StreamingQueryException, match='invalid record.*"record_offset":1'
    ):
        start_sensor_averages(stream_df, table, None, *drained).wait()
    assert table.writes() == []


def test_stream_config_requires_checkpoint():
    with pytest.raises(ValueError):
        Stream("anything", checkpoint="")


def test_order_agg_retry_restarts_stream_once(spark, awkward_dir, caplog):
    with caplog.at_level("INFO", aggregates.__name__):
        aggregates.market_order_agg_retry(spark, awkward_dir)
    assert caplog.text.count("restarting market-orders-agg") == 1


def test_landing_counts_notices_and_does_not_reprocess_input(spark, tmp_path, drained):
    source = StreamInputDir(spark, tmp_path, FEED_MESSAGE)
    topics = landing.landing_table(spark, f"{tmp_path}/topics")

    def run_job(*messages):
        stream_df = source.deliver(messages)
        notices_path = f"{tmp_path}/notices"
        job = landing.start_landing(
            stream_df, landing.CHANNELS, topics, notices_path, *drained
        ).wait()
        return job.counts["records"], job.counts["notices"]

    message = (1, "sensor-network", "message", " junk ")
    assert run_job(message, message, (2, "sensor-network", "status", "up")) == (2, 1)
    assert run_job(
        (3, "other", "message", "x"), (4, "sensor-network", "message", "")
    ) == (1, 0)
    landed_df = topics.read(SENSOR_TOPIC).select("message_id", "record_key", "payload")
    assert collect_sorted_rows(landed_df) == [
        (1, None, b" junk "),
        (1, None, b" junk "),
        (4, None, b""),
    ]


def test_pipeline_stages_run_concurrently_with_processing_time_trigger(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, FEED_MESSAGE)
    with paths.start_market_pipeline(
        source.stream(), str(tmp_path), "100 milliseconds"
    ) as job:
        for timestamp in (NOON, NOON + 600):
            source.deliver(
                [
                    (
                        timestamp,
                        "market-orders",
                        "message",
                        order_message(None, timestamp),
                    )
                ]
            )
            job.catch_up()
    stored_df = KeyedTable.under(
        spark, str(tmp_path), aggregates.MARKET_ORDER_AGG
    ).read()
    assert_rows_equal(
        stored_df.select("symbol", "end_time", "order_count"),
        [(None, at(NOON + 300), 1)],
    )
    assert spark.streams.active == []


def test_line_means_are_queryable_while_window_is_open_and_final_once_closed(
    spark, tmp_path, drained
):
    source = StreamInputDir(spark, tmp_path, SENSOR_LINE)

    def run_job(*pairs):
        lines = [
            (0, f'{{"timestamp":{NOON + offset},"temperature":{t}}}')
            for offset, t in pairs
        ]
        serve_line_means(source.deliver(lines), "means_now", *drained).wait()
        return collect_sorted_rows(
            spark.sql("SELECT start_time, temp_avg FROM means_now")
        )

    assert run_job((0, 10)) == [(at(NOON), 10)]
    assert run_job((1, 20), (1200, 5)) == [(at(NOON), 15), (at(NOON + 900), 5)]
    assert run_job((2, 99), (900, 7)) == [(at(NOON), 15), (at(NOON + 900), 6)]


def test_archive_accepts_late_records_without_duplicates(spark, tmp_path, drained):
    source = StreamInputDir(spark, tmp_path, BROKER_RECORD)
    archive_path = f"{tmp_path}/archive"
    for first_offset, timestamps in ((0, [NOON, -1]), (2, [0]), (3, [])):
        batch = records(
            [sensor_message(seconds=timestamp) for timestamp in timestamps],
            first_offset,
        )
        intake.start_archive_load(source.deliver(batch), archive_path, *drained).wait()
    stored_df = intake.read_archive(spark, archive_path)
    assert collect_sorted_rows(
        stored_df.selectExpr("record_offset", "string(event_date)", "reason")
    ) == [
        (0, "2024-11-02", None),
        (1, None, "no_event_time"),
        (2, "1970-01-01", None),
    ]


def test_publisher_recovers_from_partial_failure_on_next_run(spark, tmp_path):
    class FailingTopics(TopicTable):
        def write(self, records_df, batch=None):
            super().write(records_df, batch)
            raise ConnectionError("no acknowledgement")

    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "1.csv").write_text("header\nd1,1,2\n")
    job_dirs = [f"{tmp_path}/{name}" for name in ("files", "receipts", "checkpoint")]
    topics = TopicTable(spark, f"{tmp_path}/topics")
    quarantine_path = f"{tmp_path}/bad"
    with pytest.raises(StreamingQueryException, match="no acknowledgement"):
        Publisher(
            spark, FailingTopics(spark, topics.path), quarantine_path
        ).publish_new_files(*job_dirs)
    Publisher(spark, topics, quarantine_path).publish_new_files(*job_dirs)
    assert topics.read(PRICE_TOPIC).count() == 2
    assert collect_sorted_rows(
        spark.read.parquet(job_dirs[1]).select("run_no", "records_written")
    ) == [(1, 2)]


def test_out_of_order_price_is_counted_but_does_not_overwrite_latest(
    spark, tmp_path, drained
):
    source = StreamInputDir(spark, tmp_path, BROKER_RECORD)
    table = KeyedTable(spark, f"{tmp_path}/t", PRICES)
    for price, sent_at in ((2, NOON), (1, NOON - 1)):
        batch = records(
            [f'{{"date":"d","symbol":"s","price":{price}}}'], arrived_at=at(sent_at)
        )
        start_price_upserts(
            source.deliver(batch), table, f"{tmp_path}/bad", *drained
        ).wait()
    assert collect_sorted_rows(table.read()) == [("s", "d", 2.0, 2)]


def test_out_of_order_reading_is_counted_but_does_not_overwrite_latest(
    spark, tmp_path, drained
):
    source = StreamInputDir(spark, tmp_path, SENSOR_READING)
    table = KeyedTable.under(spark, str(tmp_path), monitors.SENSOR_STATE)
    second_batch = [make_reading(3, "a", 0), make_reading(4, "c", NOON + 900)]
    for batch in (
        [make_reading(1, "a", NOON), make_reading(2, "b", NOON - 1)],
        second_batch,
    ):
        monitors.start_latest_state(source.deliver(batch), table, *drained).wait()
    state_df = monitors.mark_silent(table.read()).select(
        "reading_id", "reading_count", "silent"
    )
    assert collect_sorted_rows(state_df) == [(1, 2, False), (2, 1, True), (4, 1, False)]


def test_open_session_is_restored_after_restart(spark, tmp_path, drained):
    source = StreamInputDir(spark, tmp_path, SENSOR_READING)
    table = KeyedTable.under(spark, str(tmp_path), monitors.SENSOR_SESSIONS)
    for offsets in ([0], [600, 1201, 1500]):
        batch = [make_reading(offset, "a", NOON + offset) for offset in offsets]
        monitors.start_sessions(source.deliver(batch), table, *drained).wait()
    assert collect_sorted_rows(table.history()) == [
        ("a", at(NOON), at(NOON + 600), 2, 20.0, 1)
    ]


def test_deduplication_evicts_state_older_than_watermark(spark, tmp_path, drained):
    source = StreamInputDir(spark, tmp_path, SENSOR_READING)
    path = f"{tmp_path}/readings"
    missing_values = {"humidity": math.nan, "photosensor": None}
    first_batch = [
        make_reading(1, "a", 0),
        *(make_reading(n, "a", NOON, **missing_values) for n in (2, 3)),
    ]
    duplicate = make_reading(4, "a", NOON, **missing_values)
    late_reading = make_reading(5, "a", NOON - 300)
    for batch in (
        first_batch,
        [duplicate, late_reading, make_reading(6, "a", NOON - 299)],
    ):
        job = monitors.start_deduplication(source.deliver(batch), path, *drained).wait()
    deduplicated_df = read_batches(
        spark, path, monitors.DISTINCT_READING_SCHEMA
    ).select("event_time")
    assert collect_sorted_rows(deduplicated_df) == [
        (at(0),),
        (at(NOON - 299),),
        (at(NOON),),
    ]
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 2


def test_alerts_persist_across_restarts_and_handle_out_of_order_readings(
    spark, tmp_path, drained
):
    source = StreamInputDir(spark, tmp_path, SENSOR_READING)
    table = KeyedTable.under(spark, str(tmp_path), alerts.RADIATION_ALERTS)

    def run_job(*pairs):
        batch = [
            make_reading(n, "a", NOON + n, radiation_level=level) for n, level in pairs
        ]
        thresholds = alerts.Thresholds(open_at=50, clear_below=40)
        alerts.start_radiation_alerts(
            source.deliver(batch), table, *drained, thresholds
        ).wait()
        return collect_sorted_rows(
            alerts.filter_valid_alerts(table.read()).drop("sensor_uuid", "opened_at")
        )

    assert run_job((0, 45), (20, 50)) == [(20, None, 50, 1)]
    assert run_job((10, 60), (1000, 40)) == [(10, None, 60, 3)]
    late_reading = (500, 0)
    assert run_job(late_reading, (1100, 39), (1200, 55)) == [
        (10, at(NOON + 1100), 60, 3),
        (1200, None, 55, 1),
    ]
    late_df = spark.read.parquet(f"{tmp_path}/checkpoint/radiation-alerts/late")
    assert collect_sorted_rows(late_df.select("reading_id")) == [(500,)]


def test_limit_matching_spans_batches_and_recovers_from_failed_write(
    spark, tmp_path, drained
):
    rng = random.Random(1)
    orders = [
        (
            n,
            rng.choice("aaab"),
            rng.choice(["limit"] + ["market"] * 6),
            1.0,
            1,
            NOON + n * 20,
        )
        for n in range(180)
    ]
    expected = []
    for order_id, symbol, trade_type, _, _, timestamp in orders:
        limit_order_ids = [
            o[0]
            for o in orders
            if o[1:3] == (symbol, "limit") and 0 <= timestamp - o[5] <= 300
        ]
        if trade_type == "market" and timestamp < orders[-1][5] - 300:
            expected.append((order_id, max(limit_order_ids, default=None)))

    orders_by_arrival = sorted(orders, key=lambda order: order[5] + rng.randrange(300))
    source = StreamInputDir(spark, tmp_path, MARKET_ORDER)
    table = KeyedTable.under(spark, str(tmp_path), matching.LIMIT_MATCHES)
    matching.start_limit_matching(
        source.deliver(orders_by_arrival[:60]), table, *drained
    ).wait()
    with pytest.raises(StreamingQueryException, match="no acknowledgement"):
        failing_sink = FailAfterWriteSink(table)
        matching.start_limit_matching(
            source.deliver(orders_by_arrival[60:120]), failing_sink, *drained
        ).wait()
    matching.start_limit_matching(
        source.deliver(orders_by_arrival[120:]), table, *drained
    ).wait()
    assert_rows_equal(table.read().select("order_id", "limit_order_id"), expected)


@pytest.mark.parametrize("name", ["radiation-alerts", "limit-matching"])
def test_ordered_streams_read_each_batch_once_and_expire_state(spark, tmp_path, name):
    start_job = matching.start_limit_matching
    layout = matching.LIMIT_MATCHES
    schema = MARKET_ORDER
    if name == "radiation-alerts":
        start_job = alerts.start_radiation_alerts
        layout = alerts.RADIATION_ALERTS
        schema = SENSOR_READING

    def make_event(n: int) -> dict:
        order = {"order_id": n, "symbol": "a", "trade_type": ("limit", "market")[n % 2]}
        return make_reading(
            n, "a", NOON + 100 * n, radiation_level=220.0, bid_price=1.0, **order
        )

    source = StreamInputDir(spark, tmp_path, schema)
    table = KeyedTable.under(spark, str(tmp_path), layout)
    with start_job(
        source.stream(), table, f"{tmp_path}/checkpoint", ZERO_INTERVAL_TRIGGER
    ) as job:
        for batch_id in range(10):
            source.deliver(map(make_event, range(3 * batch_id, 3 * batch_id + 3)))
            job.catch_up()
        assert input_rows(job) == [30]
    state_dir = tmp_path / "checkpoint" / name / "carried"
    assert sorted(batch_dir.name for batch_dir in state_dir.iterdir()) == [
        "batch=8",
        "batch=9",
    ]


def test_named_query_uses_rocksdb_even_for_small_state(spark, awkward_dir):
    output_file = aggregates.market_order_agg_job(spark, awkward_dir).inputFiles()[0]
    job_dir = Path(output_file.removeprefix("file://")).parents[3]
    assert (
        ROCKSDB_STATE
        in (job_dir / "checkpoint/market-orders-agg/offsets/0").read_text()
    )


@pytest.mark.parametrize(
    "query",
    [
        averages.sensor_averages_job,
        averages.sensor_averages_restart,
        averages.sensor_averages_backfill_merge,
        paths.sensor_feed_to_averages,
    ],
)
def test_averages_are_preserved_on_decimal_overflow(spark, tmp_path, query):
    overflow_values = {"ambient_temperature": 1e30, "humidity": 3.4028235e38}
    string_values = {name: str(value) for name, value in overflow_values.items()}
    messages = [
        sensor_message("a", NOON, **string_values),
        sensor_message("b", NOON + 1200),
    ]
    data_dir = write_tables(
        tmp_path,
        sensor_topic=records(messages),
        sensor_readings=[make_reading(1, "a", NOON, **overflow_values)],
        feed_messages=[
            (1, "sensor-network", "message", body, at(NOON)) for body in messages
        ],
    )
    stored_df = query(spark, data_dir).filter("sensor_uuid = 'a'")
    assert (
        collect_sorted_rows(stored_df.select("temp_avg", "humidity_avg"))
        == [(1e30, 3.4028235e38)] * 3
    )


def test_checkpoint_exposes_open_windows_and_remains_resumable(
    spark, tmp_path, drained
):
    source = StreamInputDir(spark, tmp_path, BROKER_RECORD)
    table = KeyedTable.under(spark, str(tmp_path), SENSOR_AVERAGES)

    def run_and_get_open_windows(*pairs):
        stream_df = source.deliver(records(make_temperature_messages(*pairs)))
        start_sensor_averages(stream_df, table, None, *drained).wait()
        open_windows_df = averages.read_open_windows(spark, drained[0])
        return collect_sorted_rows(
            open_windows_df.select("end_time", "temp_avg", "watermark_time")
        )

    assert averages.read_open_windows(spark, drained[0]).count() == 0
    means = {600: 10, 900: 15, 1200: 20, 1500: 20}
    expected = [(at(NOON + end), mean, at(NOON + 300)) for end, mean in means.items()]
    assert run_and_get_open_windows((0, 10), (600, 20)) == expected
    assert run_and_get_open_windows((900, 40))[0] == (
        at(NOON + 900),
        15,
        at(NOON + 600),
    )
    assert collect_sorted_rows(table.read().select("end_time")) == [
        (at(NOON + 300),),
        (at(NOON + 600),),
    ]


@pytest.mark.parametrize("relaxed", [False, True])
def test_order_aggregate_and_archive_jobs_respect_relaxed_quoting(
    spark, tmp_path, drained, relaxed
):
    relaxed_json = f"{{symbol:'Vek Mills',timestamp:{NOON},trade_type:\"limit\"}}"
    batch = records([relaxed_json, order_message("later", NOON + 600)])
    stream_df = StreamInputDir(spark, tmp_path, BROKER_RECORD).deliver(batch)
    path = f"{tmp_path}/archive"
    table = KeyedTable.under(spark, str(tmp_path), aggregates.MARKET_ORDER_AGG)
    aggregates.start_order_aggregates(
        stream_df, table, *drained, relaxed=relaxed
    ).wait()
    assert (
        collect_sorted_rows(table.read().select("symbol")) == [("Vek Mills",)] * relaxed
    )
    for _ in range(2):
        archive.start_order_archive(stream_df, path, *drained, relaxed=relaxed).wait()
    stored_df = archive.read_order_archive(spark, path)
    expected_first = (
        (0, "archived", True, None)
        if relaxed
        else (0, "quarantined", False, relaxed_json.encode())
    )
    columns = ("record_offset", "outcome", "relaxed", "payload")
    assert collect_sorted_rows(stored_df.select(*columns)) == [
        expected_first,
        (1, "archived", False, None),
    ]


def test_relaxed_archive_matches_decoding_with_quoted_field_names(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    raw_records = stored_rows(data_dir, "market_topic")
    repaired_records = []
    for record in raw_records:
        payload = re.sub(rb"([{,])([a-z_]+):", rb'\1"\2":', record["payload"] or b"")
        repaired_records.append(
            record | {"payload": payload, "relaxed": payload != record["payload"]}
        )
    decoded_df = decode_orders(
        create_df(spark, f"{BROKER_RECORD}, relaxed boolean", repaired_records)
    )
    actual_df = archive.market_archive_relaxed(spark, data_dir)
    assert_rows_equal(
        actual_df,
        collect_sorted_rows(
            decoded_df.dropna(subset="event_time").select(*actual_df.columns)
        ),
    )
    assert not actual_df.filter("relaxed").isEmpty()


def test_landed_messages_have_unique_offsets_in_publish_order(spark, data_dir):
    publish_times = {
        m["message_id"]: m["published_at"]
        for m in stored_rows(data_dir, "feed_messages")
    }
    trace_df = tracing.feed_message_trace(spark, data_dir)
    landed_df = landing.feed_landing_job(spark, data_dir)
    validated_df = validate_readings(landed_df).selectExpr(
        "message_id", "topic", "payload", f"if(topic = '{SENSOR_TOPIC}', reason, null)"
    )
    assert_rows_equal(
        trace_df.select("message_id", "topic", "payload", "reject_reason"),
        collect_sorted_rows(validated_df),
    )

    rows = collect_sorted_dicts(
        trace_df.select(*tracing.RECORD_KEY_COLUMNS, "message_id", "run_no")
    )
    topic_counts = Counter(row["topic"] for row in rows)
    for (topic, partition), group in groupby(
        rows, lambda row: (row["topic"], row["partition_no"])
    ):
        offsets, timestamps = zip(
            *((r["record_offset"], publish_times[r["message_id"]]) for r in group)
        )
        assert (
            partition in range(4)
            and len(set(offsets)) == len(offsets) <= topic_counts[topic] / 3
        )
        assert offsets[0] >= 0 and list(timestamps) == sorted(timestamps)
    restart_time = tracing.DEFAULT_CUTS[1]
    assert all(
        row["run_no"] == 1 + (publish_times[row["message_id"]] >= restart_time)
        for row in rows
    )
