"""Compare each order's price with the latest preceding limit order or closing price."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import MINUTE, duration_seconds, utc_day
from feedloom.market.flow import filter_priced_orders
from feedloom.operators.joins import as_of_join
from feedloom.operators.windows import DEFAULT_DELAY
from feedloom.prices.closes import get_daily_closes
from feedloom.sinks.keyed import KeyedSink, Layout
from feedloom.sources.tables import read_table
from feedloom.streaming.backlog import drain_into_table
from feedloom.streaming.jobs import DEFAULT_TRIGGER, Job, Stream
from feedloom.streaming.settling import MicroBatch, start_watermark_finalization

MAX_LIMIT_AGE = 5 * MINUTE

LIMIT_MATCHES = Layout(
    "limit_matches",
    key={"order_id": "bigint"},
    values={
        "symbol": "string",
        "event_time": "timestamp",
        "bid_price": "double",
        "limit_order_id": "bigint",
        "limit_price": "double",
        "age_seconds": "bigint",
    },
)


def match_limit_orders(
    market_df: DataFrame,
    limit_df: DataFrame,
    max_age: int = MAX_LIMIT_AGE,
    reuse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each market order to its symbol's latest limit order, at most ``max_age`` seconds older.

    Ties between limit orders in the same second are broken by the highest order ID. See
    ``as_of_join`` for ``reuse``.
    """
    latest = limit_df.groupBy("symbol", "epoch_seconds").agg(
        F.expr("max(order_id) AS limit_order_id"),
        F.expr("max_by(bid_price, order_id) AS limit_price"),
        F.col("epoch_seconds").alias("limit_seconds"),
    )
    joined = as_of_join(
        market_df, latest, "symbol", "epoch_seconds", "order_id", max_age, reuse=reuse
    )
    return joined.selectExpr(
        "order_id",
        "symbol",
        "timestamp_seconds(epoch_seconds) AS event_time",
        "bid_price",
        "limit_order_id",
        "limit_price",
        "epoch_seconds - limit_seconds AS age_seconds",
    )


def start_limit_matching(
    orders: DataFrame,
    table: KeyedSink,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    max_age: int = MAX_LIMIT_AGE,
    delay: str = DEFAULT_DELAY,
) -> Job:
    """Start a job that upserts each market order and its match once, after the watermark passes it.

    A stream-stream join would pair every market order with all limit orders within ``max_age``,
    which is quadratic in a hot symbol's order rate. The as-of join looks up one match per order.
    """

    def finalize_batch(batch: MicroBatch) -> DataFrame:
        market_df = batch.final.filter("trade_type = 'market'")
        limit_df = batch.final.filter("trade_type = 'limit'")
        table.upsert(match_limit_orders(market_df, limit_df, max_age, batch.reuse))
        return limit_df.filter(F.col("epoch_seconds") >= batch.watermark - max_age)

    fields = ("order_id", "symbol", "trade_type", "bid_price", "epoch_seconds")
    events = filter_priced_orders(orders).select(*fields)
    config = Stream("limit-matching", checkpoint, trigger_interval)
    return start_watermark_finalization(
        events, finalize_batch, config, duration_seconds(delay)
    )


def compare_with_closes(
    orders: DataFrame, closes: DataFrame, band: tuple[float, float] = (0.9, 1.1)
) -> DataFrame:
    """Join each order to its symbol's last close before the order's UTC date, with no age limit.

    ``off_band`` flags bids whose ratio to that close is outside ``band``.
    """
    previous_day = (utc_day(F.col("epoch_seconds")) - 1).alias("day")
    bids = filter_priced_orders(orders).select(
        "order_id", "symbol", "bid_price", previous_day
    )
    history = closes.withColumn("day", F.unix_date("close_date"))
    return (
        as_of_join(bids, history, "symbol", "day", "order_id")
        .select("order_id", "symbol", "bid_price", "close_date", "close_price")
        .withColumn("price_ratio", F.expr("bid_price / close_price"))
        .withColumn("off_band", ~F.col("price_ratio").between(*band))
    )


def market_limit_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each market order on the stream to its symbol's most recent limit order."""
    return drain_into_table(
        spark, data_dir, "market_orders", start_limit_matching, LIMIT_MATCHES
    )


def orders_vs_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's bid with its symbol's previous close to detect mistyped prices."""
    closes = get_daily_closes(read_table(spark, data_dir, "stock_prices"))
    return compare_with_closes(read_table(spark, data_dir, "market_orders"), closes)
