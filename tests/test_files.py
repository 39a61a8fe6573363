"""Tests for text file ingestion: line numbering, delimited files and price files.

All accounts, prices and malformed lines are synthetic test data.
"""

from __future__ import annotations

import gzip
from dataclasses import replace

import pytest

from feedloom.delimited import inspection, loading
from feedloom.prices.publishing import BadLineError, Publisher, read_receipts
from feedloom.prices.replay import export_wide_file, replay_prices
from feedloom.schemas import PRICE_TOPIC
from feedloom.sinks.receipts import Receipt
from feedloom.sources.lines import read_lines, stream_text
from feedloom.sources.topics import TopicTable
from feedloom.topics.maintenance import compact
from feedloom.topics.routing import Routing
from tests.support import (
    assert_rows_equal,
    overridden,
    collect_sorted_rows,
    stored_rows,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "files").mkdir()
    return tmp_path / "files"


@pytest.fixture
def publisher(spark, tmp_path):
    return Publisher(
        spark, TopicTable(spark, f"{tmp_path}/topics"), f"{tmp_path}/quarantine"
    )


def test_line_numbers_are_preserved_across_file_splits(spark, folder):
    texts = [f"line {line_no}" * (line_no % 3) for line_no in range(1, 500)]
    (folder / "long.txt").write_text("\r\n".join(texts))
    (folder / "packed.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_lines(spark, str(folder))
    expected = [("long.txt", line_no, text) for line_no, text in enumerate(texts, 1)]
    expected += [("packed.txt.gz", 1, "one"), ("packed.txt.gz", 2, "two")]
    assert_rows_equal(
        lines_df.selectExpr("split_part(file_id, '/', -1)", "line_no", "line_text"),
        expected,
    )


def test_socket_source_returns_streaming_dataframe(spark):
    # No connection is made before a query starts.
    lines_df = stream_text(spark, "socket://host.invalid:9999")
    assert lines_df.isStreaming and lines_df.columns == ["line_text"]


def test_schema_is_inferred_from_all_rows_of_all_files(spark, folder):
    (folder / "1.csv").write_text('n|big|"x|y"|text||none\n"1"|1|1|1|1\n\n')
    (folder / "2.csv").write_text('other\n|2147483648|1e3|"a|\\"b\\""|2||surplus\n')
    df = inspection.read_inferred(spark, str(folder), separator="|")
    assert df.columns == ["n", "big", "x|y", "text", "_c4", "none"]
    assert [
        dtype for _, dtype in df.dtypes
    ] == "int bigint double string int string".split()
    assert_rows_equal(
        df, [(1, 1, 1.0, "1", 1, None), (None, 2**31, 1e3, 'a|"b"', 2, None)]
    )


def test_inferred_table_matches_spark_csv_reader(spark, data_dir, folder):
    lines = sorted(
        stored_rows(data_dir, "bank_lines"), key=lambda line: line["line_no"]
    )
    for file_id in {line["file_id"] for line in lines}:
        texts = [line["line_text"] for line in lines if line["file_id"] == file_id]
        (folder / f"{file_id}.csv").write_text("\n".join(texts))
    expected_df = spark.read.csv(str(folder), sep=";", header=True, inferSchema=True)
    actual_df = inspection.bank_csv_inferred_table(spark, data_dir)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df))


def test_load_quarantines_malformed_lines_with_raw_text(spark, folder, tmp_path):
    (folder / "1.csv").write_text("header\n1; a \nn/a;b\n1\n1;b;c\n")
    result_df = loading.load(
        spark, str(folder), {"age": "int", "job": "string"}, f"{tmp_path}/table"
    )
    assert collect_sorted_rows(result_df.drop("file_id")) == [
        (2, 1, " a ", None, None, "loaded"),
        (3, None, None, "n/a;b", "bad_age", "quarantined"),
        (4, None, None, "1", "wrong_field_count", "quarantined"),
        (5, None, None, "1;b;c", "wrong_field_count", "quarantined"),
    ]


def test_prices_are_read_by_position_and_replayed_by_partition(
    spark, folder, publisher
):
    (folder / "1.csv").write_text(
        "date,MSFT,AAPL\n d1 , 1.5d ,2,surplus\nd2,1\nd3,1,NaN\n"
    )
    assert publisher.publish(str(folder)) == Receipt(PRICE_TOPIC, written=2, refused=2)
    quarantined_df = spark.read.parquet(publisher.quarantine).select(
        "line_text", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("d2,1", "short_line"),
        ("d3,1,NaN", "bad_second_price"),
    ]

    def replay_partitions(*partitions: int) -> list[tuple]:
        prices_df = replay_prices(publisher.topics, None, partitions=partitions)
        return collect_sorted_rows(prices_df.drop("record_offset"))

    assert (
        replay_partitions(0)
        == replay_partitions(0, 7)
        == [(0, "AAPL", "d1", "AAPL", 1.5)]
    )
    assert replay_partitions(1) == [(1, "MSFT", "d1", "MSFT", 2.0)]
    assert replay_partitions(7) == []


def test_offsets_stay_contiguous_when_symbols_share_a_partition(
    spark, folder, tmp_path
):
    (folder / "1.csv").write_text("header\nd1,1,2,3\nd2,4,5,6\n")
    topics = TopicTable(spark, f"{tmp_path}/topics")
    routing = Routing({"B": 1}, partitions=2)
    publisher = Publisher(
        spark, topics, f"{tmp_path}/bad", routing=routing, symbols="ABC"
    )
    publisher.publish(str(folder), in_order=True)
    replayed_df = publisher.publish_and_replay(str(folder))
    expected = [
        (0, offset, price) for offset, price in enumerate([1.0, 3.0, 4.0, 6.0] * 2)
    ]
    expected += [(1, offset, price) for offset, price in enumerate([2.0, 5.0] * 2)]
    assert_rows_equal(
        replayed_df.select("partition_no", "record_offset", "price"), expected
    )


def test_each_new_file_is_published_once(spark, folder, publisher, tmp_path):
    receipts_dir = f"{tmp_path}/receipts"
    for name, text in (
        ("1.csv", "header\nd1,1,2\n\n"),
        ("2.csv", "header\n"),
        (None, None),
    ):
        if name:
            (folder / name).write_text(text)
        publisher.publish_new_files(str(folder), receipts_dir, f"{tmp_path}/checkpoint")
    receipts = collect_sorted_rows(read_receipts(spark, str(folder), receipts_dir))
    assert [(name[-5:], *counts) for name, *counts in receipts] == [
        ("1.csv", 1, 2, 1, 2),
        ("2.csv", 2, 0, 0, 0),
    ]
    assert len(list((tmp_path / "receipts").iterdir())) == 2
    assert publisher.topics.read(PRICE_TOPIC).count() == 2


def test_exports_price_topic_as_wide_csv(folder, publisher, tmp_path):
    (folder / "1.csv").write_text("header\nd2,3,4\nd1,1,2.5\n")
    publisher.publish(str(folder))
    export_wide_file(publisher.topics.read(PRICE_TOPIC), f"{tmp_path}/export")
    files = [
        path.read_text().splitlines() for path in (tmp_path / "export").glob("*.csv")
    ]
    assert {lines[0] for lines in files} == {"date,AAPL price,MSFT price"}
    assert sorted(line for lines in files for line in lines[1:]) == [
        "d1,1.0,2.5",
        "d2,3.0,4.0",
    ]


def test_unordered_publish_assigns_increasing_offsets_used_by_compaction(
    folder, publisher
):
    for name, text in (
        ("1.csv", "header\nd1,1,2\nd2,3,4\n"),
        ("2.csv", "header\nd1,5,6\n"),
    ):
        (folder / name).write_text(text)
        publisher.publish(str(folder / name))
    replayed_rows = collect_sorted_rows(replay_prices(publisher.topics, None))
    assert len({row[:2] for row in replayed_rows if row[1] is not None}) == 6
    assert [row[-1] for row in replayed_rows] == [1, 3, 5, 2, 4, 6]
    compacted_df = compact(publisher.topics.read(PRICE_TOPIC))
    assert collect_sorted_rows(
        compacted_df.select("partition_no", "record_offset", "superseded")
    ) == [
        (*replayed_rows[2][:2], 2),
        (*replayed_rows[5][:2], 2),
    ]


def test_stop_on_error_publishes_nothing_if_any_file_is_invalid(
    folder, publisher, tmp_path
):
    (folder / "1.csv").write_text("header\nd1,1,2\n")
    (folder / "2.csv").write_text("header\nd2,3,4\nd3,n/a,4\nd4\n")
    strict_publisher = replace(publisher, stop_on_error=True)
    with pytest.raises(BadLineError, match="2.csv, line 3: bad_first_price"):
        strict_publisher.publish(str(folder))
    assert [path.name for path in tmp_path.iterdir()] == ["files"]
    assert strict_publisher.publish(str(folder / "1.csv")) == Receipt(
        PRICE_TOPIC, written=2, refused=0
    )
