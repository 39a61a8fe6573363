"""Streaming aggregation, backfill, compaction and queries for the ``sensor_averages`` table.

The table holds mean temperature, mean humidity and peak radiation per sensor over 15-minute
windows that slide every 5 minutes.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.latest import get_latest_records
from feedloom.operators.windows import DEFAULT_DELAY
from feedloom.sensors import wire
from feedloom.sensors.windows import compute_sliding_averages
from feedloom.sinks.keyed import KeyedSink, KeyedTable, Layout
from feedloom.sources.tables import read_table
from feedloom.streaming.backlog import backlog
from feedloom.streaming.checkpoints import read_state
from feedloom.streaming.jobs import DEFAULT_TRIGGER, UNTIL_DRAINED, Job, Stream
from feedloom.streaming.replay import (
    DEFAULT_CUTS,
    DeliveryTaggingSink,
    replay_by_arrival,
)
from feedloom.workspace import create_work_folder

STREAM_NAME = "iot-sensor-agg"
QUARANTINE_STREAM_NAME = "iot-sensor-quarantine"

MEANS = ("temp_avg", "humidity_avg")
STATISTICS = (*MEANS, "max_radiation_level")

# A mean that overflows its decimal column is stored in the corresponding overflow column.
SENSOR_AVERAGES = Layout(
    "sensor_averages",
    key={"sensor_uuid": "string", "start_time": "timestamp", "end_time": "timestamp"},
    values={
        "temp_avg": "decimal(38,12)",
        "humidity_avg": "decimal(38,12)",
        "max_radiation_level": "int",
        "temp_avg_overflow": "double",
        "humidity_avg_overflow": "double",
    },
)


def start_sensor_averages(
    records: DataFrame,
    table: KeyedSink,
    quarantine: str | None,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    delay: str = DEFAULT_DELAY,
) -> Job:
    """Stream windowed sensor averages into ``table`` and invalid records into ``quarantine``.

    Each window is written once, when the watermark (max event time minus ``delay``) reaches its
    end. Restarting from the same checkpoint restores open windows without reprocessing records.
    If ``quarantine`` is None, the stream fails with an error identifying the first invalid record.
    """
    readings = wire.decode_readings(
        records, on_error="fail" if quarantine is None else "skip"
    )
    agg_config = Stream(STREAM_NAME, checkpoint, trigger_interval)
    job = agg_config.into_table(
        cast_to_table_schema(compute_sliding_averages(readings, delay)), table
    )
    if quarantine is None:
        return job
    quarantine_config = Stream(QUARANTINE_STREAM_NAME, checkpoint, trigger_interval)
    return job.then(
        lambda: quarantine_config.into_files(
            wire.get_rejected_readings(records), quarantine
        )
    )


def backfill_averages(readings: DataFrame, table: KeyedSink) -> None:
    """Recompute and upsert all windows for ``readings``. This operation is idempotent."""
    table.upsert(cast_to_table_schema(compute_sliding_averages(readings)))


def get_latest_writes(write_log: DataFrame) -> DataFrame:
    """Return the latest write and the number of ``versions`` per key in an exported write log."""
    version_count = F.expr("count(DISTINCT batch_id) AS versions")
    columns = [*STATISTICS, "batch_id"]
    return get_latest_records(
        write_log, [*SENSOR_AVERAGES.key], ["batch_id"], columns, [version_count]
    )


def compact_write_log(write_log: DataFrame, path: str) -> KeyedTable:
    """Compact a write log into a keyed table with one row per key, preserving column types."""
    latest_writes = get_latest_writes(write_log)
    value_types = {
        name: dtype
        for name, dtype in latest_writes.dtypes
        if name not in SENSOR_AVERAGES.key
    }
    table = KeyedTable(
        write_log.sparkSession, path, replace(SENSOR_AVERAGES, values=value_types)
    )
    table.replace_all(latest_writes)
    return table


def get_latest_windows(averages: DataFrame, limit: int = 3) -> DataFrame:
    """Return the latest ``limit`` windows per sensor; tasks apply the limit before the shuffle."""
    window_spec = Window.partitionBy("sensor_uuid").orderBy(
        F.desc("start_time"), "end_time"
    )
    recency = F.row_number().over(window_spec).alias("recency")
    columns = ("sensor_uuid", recency, "start_time", "end_time", *STATISTICS)
    return averages.select(*columns).filter(F.col("recency") <= limit)


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a stopped job's open windows, with their partial aggregates and ``watermark_time``.

    Only the checkpoint is read, and the job can resume from it afterwards.
    """
    # The state holds the job's aggregation buffers, in the same order as its aggregates.
    value_schema = (
        "temp_sum double, temp_count bigint, humidity_sum double, humidity_count bigint, "
        "peak double, reading_count bigint"
    )
    key_schema = "sensor_uuid string, window struct<start: timestamp, end: timestamp>"
    return read_state(
        spark, Stream(STREAM_NAME, checkpoint), key_schema, value_schema
    ).selectExpr(
        "sensor_uuid",
        "window.start AS start_time",
        "window.end AS end_time",
        "try_divide(temp_sum, temp_count) AS temp_avg",
        "try_divide(humidity_sum, humidity_count) AS humidity_avg",
        "try_cast(peak AS int) AS max_radiation_level",
        "watermark_time",
    )


def cast_to_table_schema(averages: DataFrame) -> DataFrame:
    """Cast window aggregates to the table's column types.

    Means that do not fit go to the overflow columns; a peak outside the 32-bit range becomes null.
    """
    casts = {
        name: F.col(name).try_cast(SENSOR_AVERAGES.values[name]) for name in STATISTICS
    }
    overflows = {
        f"{name}_overflow": F.when(casts[name].isNull(), F.col(name)) for name in MEANS
    }
    return averages.withColumns(casts | overflows)


def with_double_means(averages: DataFrame) -> DataFrame:
    """Coalesce each mean and its overflow column into a single double column."""
    means = {
        name: F.coalesce(F.col(name).cast("double"), f"{name}_overflow")
        for name in MEANS
    }
    return averages.withColumns(means).drop(*(f"{name}_overflow" for name in MEANS))


def _drain_sensor_topic(spark: SparkSession, data_dir: str) -> tuple[KeyedTable, str]:
    """Run the job until the recorded topic is fully consumed; return its table and checkpoint."""
    work_dir = create_work_folder(spark, "sensor-averages")
    table = KeyedTable.under(spark, work_dir, SENSOR_AVERAGES)
    quarantine = f"{work_dir}/quarantine"
    checkpoint = f"{work_dir}/checkpoint"
    with backlog(spark, data_dir, "sensor_topic") as records:
        start_sensor_averages(
            records, table, quarantine, checkpoint, UNTIL_DRAINED
        ).wait()
    return table, checkpoint


def sensor_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor topic into the keyed table of sliding-window averages."""
    table, _ = _drain_sensor_topic(spark, data_dir)
    return with_double_means(table.read())


def sensor_checkpoint_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and stop the sensor job, then return the open windows from its checkpoint."""
    _, checkpoint = _drain_sensor_topic(spark, data_dir)
    return read_open_windows(spark, checkpoint)


def sensor_averages_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_CUTS[1]
) -> DataFrame:
    """Simulate a stop and restart of the sensor job, and report which run wrote each window."""
    work_dir = create_work_folder(spark, "sensor-restart")
    schema = SENSOR_AVERAGES.with_values(reading_count="bigint", run_no="int")
    table = KeyedTable.under(spark, work_dir, schema)
    quarantine = f"{work_dir}/quarantine"
    checkpoint = f"{work_dir}/checkpoint"
    with replay_by_arrival(spark, data_dir, "sensor_topic", [stop_at]) as replay:
        records = replay.stream()
        sink = DeliveryTaggingSink(table, replay, "run_no")
        for _ in replay.deliveries():
            start_sensor_averages(
                records, sink, quarantine, checkpoint, UNTIL_DRAINED
            ).wait()
    return with_double_means(table.read())


def sensor_averages_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the sensor table's write log to the latest row per key."""
    path = f"{create_work_folder(spark, 'sensor-compaction')}/{SENSOR_AVERAGES.name}"
    return compact_write_log(read_table(spark, data_dir, "prior_writes"), path).read()


def sensor_averages_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the sensor windows from the archive and upsert them into the existing table."""
    table = KeyedTable.under(
        spark, create_work_folder(spark, "sensor-backfill"), SENSOR_AVERAGES
    )
    table.upsert(
        cast_to_table_schema(
            get_latest_writes(read_table(spark, data_dir, "prior_writes"))
        )
    )
    baseline_version = table.last_write()
    backfill_averages(read_table(spark, data_dir, "sensor_readings"), table)
    return with_double_means(table.read_changes(baseline_version))


def latest_windows_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest windows for each sensor in the keyed table."""
    return get_latest_windows(
        get_latest_writes(read_table(spark, data_dir, "prior_writes"))
    )
