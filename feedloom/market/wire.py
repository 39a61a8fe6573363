"""Permissive decoding of the order wire format: malformed records yield nulls and never fail a job.

{"bid_price":163.17,"order_quantity":2400,"symbol":"Acme","timestamp":1730548801,
 "trade_type":"limit"}
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.json_members import (
    decode_utf8,
    with_json_fields,
    normalize_json_quotes,
)
from feedloom.functions.staging import with_computed
from feedloom.functions.times import utc_hour
from feedloom.operators.windows import with_event_time
from feedloom.sources.tables import read_for_decoding

MESSAGE_SCHEMA = "symbol string, trade_type string, bid_price double, order_quantity bigint, timestamp bigint"
FIELDS = ("symbol", "trade_type", "bid_price", "order_quantity", "epoch_seconds")


def decode_orders(records: DataFrame, relaxed: bool = False) -> DataFrame:
    """Add the order fields and ``event_time`` to a batch or stream of records with a ``payload``.

    A field that is missing or has the wrong type, such as a quoted number, nulls only its own
    column. A payload that is not a JSON object nulls all of them.

    ``relaxed`` also accepts unquoted field names and single-quoted strings, as in
    ``{symbol:'Acme'}``, and adds a ``relaxed`` column that flags payloads using either.
    """
    json_text = decode_utf8(F.col("payload"))
    flag_cols = []
    text_df = records.withColumn("_text", json_text)
    if relaxed:
        text_df = with_computed(records, _text=normalize_json_quotes(json_text))
        flag_cols = [(F.col("_text") != json_text).alias("relaxed")]
    return with_event_time(
        with_json_fields(text_df, "_order", F.col("_text"), MESSAGE_SCHEMA)
        .select(*records.columns, "_order.*", *flag_cols)
        .withColumnRenamed("timestamp", "epoch_seconds")
    )


def count_missing_fields(records: DataFrame) -> DataFrame:
    """Count the nulls in each decoded field per UTC hour of arrival.

    This is the only signal of producer schema drift: the window job just reports lower counts.
    """
    fields = ("symbol", "trade_type", "bid_price", "order_quantity", "event_time")
    null_counts = (
        F.expr(f"count_if({name} IS NULL) AS without_{name}") for name in fields
    )
    hour = utc_hour(F.col("arrived_at")).alias("hour_start")
    return (
        decode_orders(records)
        .groupBy(hour)
        .agg(F.expr("count(*) AS record_count"), *null_counts)
    )


def market_decode_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record of the order topic into flat columns, with nulls for malformed values."""
    orders = decode_orders(read_for_decoding(spark, data_dir, "market_topic"))
    return orders.select("partition_no", "record_offset", *FIELDS, "event_time")


def market_decode_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly null counts for each order field after permissive decoding."""
    return count_missing_fields(read_for_decoding(spark, data_dir, "market_topic"))
