"""Archive of typed orders ingested from the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import utc_date
from feedloom.market.wire import FIELDS, decode_orders
from feedloom.streaming.backlog import backlog
from feedloom.streaming.jobs import DEFAULT_TRIGGER, UNTIL_DRAINED, Job, Stream
from feedloom.workspace import create_work_folder

ARCHIVE_SCHEMA = (
    "partition_no int, record_offset bigint, symbol string, trade_type string, bid_price double, "
    "order_quantity bigint, epoch_seconds bigint, event_time timestamp, relaxed boolean, "
    "payload binary, outcome string, event_date date"
)


def start_order_archive(
    records: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    relaxed: bool = False,
) -> Job:
    """Stream order records to ``archive_path`` exactly once, including all late-arriving records.

    Orders with an event time go to ``outcome=archived``, partitioned by UTC date. All other records
    go to ``outcome=quarantined`` with their raw payload. Both are written in a single commit.
    ``relaxed`` also accepts and flags messages with unquoted field names or single quotes.
    """
    orders = decode_orders(records, relaxed)
    has_event_time = F.isnotnull("event_time")
    output_df = orders.select(
        "partition_no",
        "record_offset",
        *FIELDS,
        "event_time",
        (F.col("relaxed") if relaxed else F.lit(False)).alias("relaxed"),
        F.when(~has_event_time, F.col("payload")).alias("payload"),
        F.when(has_event_time, "archived").otherwise("quarantined").alias("outcome"),
        utc_date(F.col("event_time")).alias("event_date"),
    )
    stream_config = Stream("market-orders-archive", checkpoint, trigger_interval)
    return stream_config.into_files(output_df, archive_path, ["outcome", "event_date"])


def read_order_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all committed records from an archive, including quarantined records."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)


def market_archive_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the order topic, allowing unquoted field names and single quotes in messages."""
    work_dir = create_work_folder(spark, "order-archive")
    archive_path = f"{work_dir}/archive"
    checkpoint = f"{work_dir}/checkpoint"
    with backlog(spark, data_dir, "market_topic") as records:
        start_order_archive(
            records, archive_path, checkpoint, UNTIL_DRAINED, relaxed=True
        ).wait()
    archived_df = read_order_archive(spark, archive_path).filter("outcome = 'archived'")
    return archived_df.drop("payload", "outcome", "event_date")
