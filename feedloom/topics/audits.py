"""Audits of recorded topics. Inputs are broker records with ``source_table`` naming their topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.json_members import json_kind_sql, decode_utf8, with_json_object
from feedloom.functions.times import duration_seconds, period_start, utc_hour
from feedloom.sources.tables import read_table
from feedloom.streaming.jobs import DEFAULT_TRIGGER

TOPIC_TABLES = ("sensor_topic", "market_topic", "price_topic")

# Offsets are unique within a partition, so this also caps the number of records per segment.
OFFSETS_PER_SEGMENT = 2**16

_PARTITION_KEYS = ("source_table", "partition_no")


def _read_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all recorded topics, tagging each record with its source table."""
    tables = (
        read_table(spark, data_dir, name).withColumn("source_table", F.lit(name))
        for name in TOPIC_TABLES
    )
    return reduce(DataFrame.unionByName, tables)


def audit_partitions(
    records: DataFrame, offsets_per_segment: int = OFFSETS_PER_SEGMENT
) -> DataFrame:
    """Report each partition's offset range, gaps, size, timestamp reversals and load ratio.

    Adjacent records are compared within offset segments, then only the boundaries of adjacent
    segments are compared, so no task has to sort a whole partition.
    """
    segmented = records.selectExpr(
        *_PARTITION_KEYS,
        f"record_offset DIV {offsets_per_segment} AS stretch",
        "record_offset AS first_offset",
        "arrived_at AS first_arrival",
        "octet_length(payload) AS payload_bytes",
    ).repartition(*_PARTITION_KEYS, "stretch")
    runs = segmented.selectExpr(
        "*",
        "first_offset AS last_offset",
        "first_arrival AS last_arrival",
        "1 AS record_count",
        "int(payload_bytes IS NULL) AS null_payloads",
        "0 AS gap_count",
        "0 AS time_reversals",
    )
    partition_stats = _merge_runs(
        _merge_runs(runs, *_PARTITION_KEYS, "stretch"), *_PARTITION_KEYS
    )
    mean_load = F.avg("record_count").over(Window.partitionBy("source_table"))
    return partition_stats.select(
        *_PARTITION_KEYS,
        "record_count",
        "first_offset",
        "last_offset",
        F.expr("last_offset - first_offset - (record_count - 1) AS missing_offsets"),
        "gap_count",
        "null_payloads",
        "payload_bytes",
        "time_reversals",
        (F.col("record_count") / mean_load).alias("load_ratio"),
    )


def _merge_runs(runs: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate consecutive runs of records, adding the gaps and reversals at their boundaries."""
    offset_window = Window.partitionBy(*group_cols).orderBy("first_offset")
    boundary_flags = {
        "is_gap": F.col("first_offset") - 1 > F.lag("last_offset").over(offset_window),
        "is_reversal": F.col("first_arrival")
        < F.lag("last_arrival").over(offset_window),
    }
    return (
        runs.withColumns(boundary_flags)
        .groupBy(*group_cols)
        .agg(
            F.expr("min(first_offset) AS first_offset"),
            F.expr("max(last_offset) AS last_offset"),
            F.expr("min_by(first_arrival, first_offset) AS first_arrival"),
            F.expr("max_by(last_arrival, last_offset) AS last_arrival"),
            F.expr("sum(record_count) AS record_count"),
            F.expr("sum(null_payloads) AS null_payloads"),
            F.expr("nvl(sum(payload_bytes), 0) AS payload_bytes"),
            F.expr("sum(gap_count) + count_if(is_gap) AS gap_count"),
            F.expr("sum(time_reversals) + count_if(is_reversal) AS time_reversals"),
        )
    )


def compute_throughput(
    records: DataFrame, trigger_interval: str = DEFAULT_TRIGGER
) -> DataFrame:
    """Compute the record count, bytes and busiest partition per topic and trigger interval."""
    slot = period_start(
        F.unix_seconds("arrived_at"), duration_seconds(trigger_interval)
    )
    per_partition = records.groupBy(
        *_PARTITION_KEYS, F.timestamp_seconds(slot).alias("slot_start")
    ).agg(F.expr("count(*) AS records"), F.expr("sum(octet_length(payload)) AS bytes"))
    return per_partition.groupBy("source_table", "slot_start").agg(
        F.expr("sum(records) AS record_count"),
        F.expr("nvl(sum(bytes), 0) AS payload_bytes"),
        F.expr("count(*) AS active_partitions"),
        F.expr("min_by(partition_no, (-records, partition_no)) AS busiest_partition"),
        F.expr("max(records) AS busiest_records"),
    )


def count_duplicate_records(records: DataFrame) -> DataFrame:
    """Count non-empty records and duplicates of an earlier key and payload per topic and UTC hour.

    Producers resend after a reconnect, and the window jobs count every duplicate. Only a digest of
    each payload is shuffled, and only once per task regardless of the number of duplicates.
    """
    hashed = records.filter("octet_length(payload) > 0").select(
        "source_table",
        "record_key",
        F.expr("unhex(sha2(payload, 256)) AS digest"),
        utc_hour(F.col("arrived_at")).alias("hour_start"),
    )
    grouped = hashed.groupBy("source_table", "record_key", "digest")
    first_occurrences = grouped.agg(F.expr("min(hour_start) AS hour_start"))
    hour_keys = ["source_table", "hour_start"]
    return (
        hashed.groupBy(*hour_keys)
        .agg(F.expr("count(*) AS record_count"))
        .join(first_occurrences.groupBy(*hour_keys).count(), hour_keys, "left")
        .selectExpr(
            *hour_keys, "record_count", "record_count - nvl(count, 0) AS resent_count"
        )
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Count top-level fields by topic and JSON type, with the times they were first and last seen.

    Payloads that aren't a single JSON object are counted as 'unreadable', with a null field name.
    """
    parsed = with_json_object(records, "members", decode_utf8(F.col("payload")))
    fields = parsed.filter("members IS NULL OR size(members) > 0").selectExpr(
        "source_table", "arrived_at", "explode_outer(members) AS (field_name, value)"
    )
    json_type = F.expr(f"nvl({json_kind_sql('value')}, 'unreadable') AS json_kind")
    return fields.groupBy("source_table", "field_name", json_type).agg(
        F.expr("count(*) AS record_count"),
        F.expr("min(arrived_at) AS first_seen"),
        F.expr("max(arrived_at) AS last_seen"),
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range, gaps, null payloads, size and skew of each topic partition."""
    return audit_partitions(_read_all_topics(spark, data_dir))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records and bytes per topic and 3-minute trigger, for sizing the streaming jobs."""
    return compute_throughput(_read_all_topics(spark, data_dir))


def topic_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records, which inflate window counts, per topic and hour."""
    return count_duplicate_records(_read_all_topics(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each topic to detect schema drift."""
    return profile_json_fields(_read_all_topics(spark, data_dir))
