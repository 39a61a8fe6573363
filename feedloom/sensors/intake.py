"""Sensor ingestion: decoding, loading, quarantine, recovery, archiving and republishing."""

from __future__ import annotations

import logging

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import utc_date
from feedloom.operators.joins import broadcast_if_small
from feedloom.operators.validation import INVALID_RECORD
from feedloom.schemas import SENSOR_TOPIC
from feedloom.sensors import wire
from feedloom.sinks.files import write_table
from feedloom.sinks.receipts import Receipt
from feedloom.sources.tables import read_for_decoding, read_table
from feedloom.sources.topics import Topics, TopicTable
from feedloom.streaming.backlog import backlog
from feedloom.streaming.jobs import DEFAULT_TRIGGER, UNTIL_DRAINED, Job, Stream
from feedloom.workspace import create_work_folder

log = logging.getLogger(__name__)

RECORD_ID_COLUMNS = ("partition_no", "record_offset")

ARCHIVE_SCHEMA = (
    "partition_no int, record_offset bigint, sensor_uuid string, photosensor double, "
    "radiation_level double, humidity double, ambient_temperature double, epoch_seconds bigint, "
    "payload binary, reason string, field_name string, outcome string, event_date date"
)


class InvalidRecordError(ValueError):
    """Raised on an invalid record in stop-on-error mode, identifying the record and the reason."""


def load_all_or_nothing(records: DataFrame, path: str) -> DataFrame:
    """Write all records as typed readings, or raise on the first invalid one and commit nothing."""
    readings = wire.decode_readings(records, on_error="fail")
    try:
        return write_table(
            readings.select(*RECORD_ID_COLUMNS, *wire.FIELDS, "event_time"), path
        )
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if message.startswith(INVALID_RECORD):
            raise InvalidRecordError(message) from error
        raise


def find_blocked_partitions(records: DataFrame) -> DataFrame:
    """Return each partition's first invalid offset, with counts of preceding and blocked records.

    The blocked count includes the invalid record itself.
    """
    stop_offsets = (
        wire.get_rejected_readings(records)
        .groupBy("partition_no")
        .agg(F.expr("min(record_offset) AS stop_offset"), F.expr("count(*) AS invalid"))
    )
    return (
        records.join(broadcast_if_small(stop_offsets), "partition_no", "left")
        .groupBy("partition_no", "stop_offset")
        .agg(
            F.expr(
                "count_if(nvl(record_offset < stop_offset, true)) AS records_before"
            ),
            F.expr("count_if(record_offset >= stop_offset) AS records_blocked"),
            F.expr("nvl(max(invalid), 0) AS invalid_records"),
        )
    )


def recover_rejects(quarantined: DataFrame, path: str) -> DataFrame:
    """Reprocess quarantined records, repairing incorrectly quoted numbers.

    All records are written, partitioned by ``outcome``, and returned. Valid readings are marked
    'recovered'; the rest stay 'quarantined' with their payload and remaining validation error.
    """
    validated = wire.validate_readings(
        quarantined.select(*RECORD_ID_COLUMNS, "payload"), fix_quoting=True
    )
    return write_table(
        _with_outcome(validated, "recovered", "repaired_fields"), path, ["outcome"]
    )


def start_archive_load(
    records: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
) -> Job:
    """Stream sensor records to ``archive_path`` exactly once, without dropping late data.

    Valid readings go to ``outcome=archived``, partitioned by UTC event date, and all other records
    to ``outcome=quarantined``. Both are written in a single commit, so no record is lost.
    """
    missing_event_time = F.expr("reason IS NULL AND event_time IS NULL")
    validated = wire.validate_readings(records).withColumns(
        {
            "reason": F.when(missing_event_time, "no_event_time").otherwise(
                F.col("reason")
            ),
            "field_name": F.when(missing_event_time, "timestamp").otherwise(
                F.col("field_name")
            ),
            "event_date": utc_date(F.col("event_time")),
        }
    )
    config = Stream("iot-sensor-archive", checkpoint, trigger_interval)
    archive_df = _with_outcome(validated, "archived", "event_date")
    return config.into_files(archive_df, archive_path, ["outcome", "event_date"])


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all committed records from an archive, including quarantined ones."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Summarize an archive by partition and event date. Quarantined records have a null date."""
    return archive_df.groupBy("partition_no", "event_date").agg(
        F.expr("count(*) AS record_count"),
        F.expr("min(record_offset) AS first_offset"),
        F.expr("max(record_offset) AS last_offset"),
        F.expr("count(DISTINCT sensor_uuid) AS sensor_count"),
    )


def republish_readings(
    readings: DataFrame, topics: Topics, topic: str = SENSOR_TOPIC
) -> Receipt:
    """Publish readings unkeyed, skipping rows with nulls, which the wire format cannot encode."""
    complete_readings = readings.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in wire.FIELDS)
    )
    records = wire.encode_readings(complete_readings).withColumn("topic", F.lit(topic))
    written_count = topics.write(records.select("reading_id", "topic", "payload")).count
    return Receipt(
        topic, written_count, refused=readings.count() - written_count
    ).logged()


def _with_outcome(
    validated: DataFrame, valid_outcome: str, *extra_columns: str
) -> DataFrame:
    """Add ``outcome``, keeping typed columns for valid rows and payload and error for the rest."""
    return validated.selectExpr(
        *RECORD_ID_COLUMNS,
        *(
            f"if(reason IS NULL, {name}, null) AS {name}"
            for name in (*wire.FIELDS, *extra_columns)
        ),
        "if(reason IS NULL, null, payload) AS payload",
        "reason",
        "field_name",
        f"if(reason IS NULL, '{valid_outcome}', 'quarantined') AS outcome",
    )


def sensor_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode sensor records that strictly match the wire format into typed readings."""
    readings = wire.decode_readings(read_for_decoding(spark, data_dir, "sensor_topic"))
    return readings.select(*RECORD_ID_COLUMNS, *wire.FIELDS, "event_time")


def sensor_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid sensor record with its raw payload, reason and failing field."""
    rejects = wire.get_rejected_readings(read_table(spark, data_dir, "sensor_topic"))
    path = f"{create_work_folder(spark, 'sensor-rejects')}/quarantine"
    return write_table(
        rejects.select(*RECORD_ID_COLUMNS, "reason", "field_name", "payload"), path
    )


def sensor_decode_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try a stop-on-error load of the sensor topic and report where each partition is blocked."""
    records = read_table(spark, data_dir, "sensor_topic")
    try:
        load_all_or_nothing(
            records, f"{create_work_folder(spark, 'sensor-load')}/readings"
        )
        failed = False
    except InvalidRecordError as error:
        log.warning("nothing was loaded: %s", error)
        failed = True
    return find_blocked_partitions(records).withColumn("load_failed", F.lit(failed))


def sensor_rejects_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined sensor records whose only error is incorrectly quoted numbers."""
    path = f"{create_work_folder(spark, 'sensor-recovery')}/reprocessed"
    reprocessed = recover_rejects(sensor_decode_rejects(spark, data_dir), path)
    recovered = reprocessed.filter("outcome = 'recovered'")
    return recovered.select(*RECORD_ID_COLUMNS, *wire.FIELDS, "repaired_fields")


def sensor_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor topic into a typed, date-partitioned archive and summarize all records."""
    work_dir = create_work_folder(spark, "sensor-archive")
    archive_path = f"{work_dir}/archive"
    checkpoint = f"{work_dir}/checkpoint"
    with backlog(spark, data_dir, "sensor_topic") as records:
        start_archive_load(records, archive_path, checkpoint, UNTIL_DRAINED).wait()
    return summarize_archive(read_archive(spark, archive_path))


def sensor_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the archived readings in the wire format and republish them for replay."""
    topics = TopicTable(
        spark, create_work_folder(spark, "sensor-topic"), "reading_id bigint"
    )
    republish_readings(read_table(spark, data_dir, "sensor_readings"), topics)
    return topics.read(SENSOR_TOPIC).selectExpr(
        "reading_id", "string(payload) AS payload"
    )
