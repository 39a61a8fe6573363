"""Tests for table sinks: atomic writes, idempotency and keyed upserts."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from feedloom.schemas import SENSOR_READING
from feedloom.sensors.averages import (
    SENSOR_AVERAGES,
    backfill_averages,
    cast_to_table_schema,
)
from feedloom.sinks.files import read_batches, write_batch, write_table
from feedloom.sinks.keyed import CompactingSink, KeyedTable, Layout
from feedloom.sinks.wide_column import WideColumnTable
from feedloom.workspace import ScratchTables, materialize, get_shared_root
from tests.support import (
    NOON,
    at,
    create_df,
    overridden,
    make_reading,
    collect_sorted_rows,
)

SCORES_LAYOUT = Layout("scores", key={"name": "string"}, values={"score": "int"})


@pytest.fixture
def scores(spark, tmp_path):
    return KeyedTable.under(spark, str(tmp_path), SCORES_LAYOUT)


def upsert(table: KeyedTable, *rows: tuple) -> None:
    table.upsert(create_df(table.spark, table.layout.schema, rows))


def test_failed_write_leaves_no_table(spark, tmp_path):
    with pytest.raises(SparkRuntimeException):
        write_table(
            spark.range(99).filter("assert_true(id < 98) IS NULL"), f"{tmp_path}/table"
        )
    assert not (tmp_path / "table").exists()


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    stored_df = write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(FileExistsError):
        write_table(spark.range(9), f"{tmp_path}/table")
    assert stored_df.count() == 3


def test_task_retries_do_not_duplicate_rows(spark, scores):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(100, numPartitions=2).selectExpr(
        "string(id) AS name", "int(id) AS score"
    )
    scores.upsert(df.mapInArrow(fail_on_first_attempt, df.schema))
    assert collect_sorted_rows(
        scores.history().drop("write_no")
    ) == collect_sorted_rows(df)


def test_named_batch_write_is_idempotent(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert read_batches(spark, path, "id bigint").count() == 0
    for batch_name in ("first", "first", "second", None, None):
        write_batch(spark.range(1), path, batch_name)
    assert read_batches(spark, path, "id bigint").count() == 4


def test_upsert_replaces_rows_including_null_keys_and_values(scores):
    upsert(scores, ("kept", 1), ("blanked", 2), (None, 3))
    upsert(scores, ("new", 4), ("blanked", None), (None, 5))
    assert collect_sorted_rows(scores.read_changes(since_write=1)) == [
        (None, 5, "replaced"),
        ("blanked", None, "replaced"),
        ("kept", 1, "kept"),
        ("new", 4, "inserted"),
    ]


def test_repeated_upsert_and_compaction_preserve_latest_rows(scores):
    for rows in ([("a", 1), ("b", 1)], [("a", 2)], [("a", 2)]):
        upsert(scores, *rows)
    assert collect_sorted_rows(scores.read()) == [("a", 2), ("b", 1)]
    scores.compact()
    assert collect_sorted_rows(scores.history()) == [("a", 2, 4), ("b", 1, 4)]
    upsert(scores, ("b", 3))
    assert collect_sorted_rows(scores.read()) == [("a", 2), ("b", 3)]


def test_backfill_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SENSOR_AVERAGES)
    readings_df = create_df(
        spark, SENSOR_READING, [make_reading(1, "a", NOON, humidity=None)]
    )
    backfill_averages(readings_df, table)
    first_run_rows = collect_sorted_rows(table.read())
    backfill_averages(readings_df, table)
    assert (
        len(first_run_rows) == 3 and collect_sorted_rows(table.read()) == first_run_rows
    )


@pytest.mark.parametrize(
    "layout", [SCORES_LAYOUT, SENSOR_AVERAGES], ids=lambda layout: layout.name
)
def test_empty_batch_writes_no_files(spark, tmp_path, layout):
    table = KeyedTable(spark, str(tmp_path), layout)
    upsert(table)
    assert list(tmp_path.iterdir()) == []
    assert collect_sorted_rows(table.read()) == []


def test_windows_are_partitioned_by_utc_date_sorted_descending_and_cast_to_schema(
    spark, tmp_path
):
    midnight = NOON + 12 * 3600
    levels = {midnight - 300: 3e9, midnight: -7.9, midnight + 300: 201.9}
    rows = [
        ("a", at(start), at(start + 900), 1.25, None, level)
        for start, level in levels.items()
    ]
    input_layout = SENSOR_AVERAGES.with_values(
        **dict.fromkeys(SENSOR_AVERAGES.values, "double")
    )
    table = KeyedTable(spark, str(tmp_path), SENSOR_AVERAGES)
    table.upsert(
        cast_to_table_schema(create_df(spark, input_layout.schema, rows).repartition(3))
    )

    def read_partition(start_date: str) -> list[tuple]:
        columns = pq.read_table(
            tmp_path / "write_no=1" / f"start_date={start_date}"
        ).to_pydict()
        return list(zip(columns["temp_avg"], columns["max_radiation_level"]))

    assert read_partition("2024-11-02") == [(Decimal("1.25"), None)]
    assert read_partition("2024-11-03") == [
        (Decimal("1.25"), 201),
        (Decimal("1.25"), -7),
    ]


def test_ddl_partitions_by_sensor_and_clusters_by_start_time_descending():
    statement = " ".join(
        WideColumnTable("results", SENSOR_AVERAGES).create_statement().split()
    )
    assert statement == (
        "CREATE TABLE IF NOT EXISTS results.sensor_averages ( sensor_uuid text, "
        "start_time timestamp, end_time timestamp, temp_avg decimal, humidity_avg decimal, "
        "max_radiation_level int, temp_avg_overflow double, humidity_avg_overflow double, "
        "PRIMARY KEY ((sensor_uuid), start_time, end_time) ) "
        "WITH CLUSTERING ORDER BY (start_time DESC, end_time ASC);"
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with overridden(spark, allow_core_confs), overridden(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        files = materialize(spark.range(3), "numbers").inputFiles()
    assert {Path(uri.removeprefix("file://")).parents[1] for uri in files} == {tmp_path}


def test_shared_root_falls_back_to_warehouse_dir():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert (
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == "hdfs:///warehouse"
    )


def test_scratch_tables_are_deleted_when_no_longer_needed(spark):
    with ScratchTables() as scratch:
        tables = [scratch.store(spark.range(3), "numbers") for _ in range(2)]
        files = [
            Path(table.inputFiles()[0].removeprefix("file://")) for table in tables
        ]
        scratch.keep_only(tables[1])
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_compacting_sink_limits_history_to_max_writes(spark, scores):
    sink = CompactingSink(scores, max_writes=2)
    for score in range(6):
        sink.upsert(
            create_df(
                spark,
                SCORES_LAYOUT.schema,
                [("always", score), (f"once {score}", score)],
            )
        )
        assert scores.history().select("write_no").distinct().count() <= 2
    assert collect_sorted_rows(scores.read()) == [
        ("always", 5),
        *((f"once {n}", n) for n in range(6)),
    ]


def test_rows_for_same_sensor_and_date_are_written_to_one_file(
    spark, tmp_path, many_slices
):
    table = KeyedTable(spark, str(tmp_path), SENSOR_AVERAGES)
    readings = [make_reading(n, f"s{n % 7}", NOON + 60 * n) for n in range(300)]
    backfill_averages(create_df(spark, SENSOR_READING, readings), table)
    assert (
        table.read().selectExpr("sensor_uuid", "input_file_name()").distinct().count()
        == 7
    )
