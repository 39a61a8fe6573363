"""The ``market_order_agg`` table: price and quantity statistics per symbol and trade type, over
15-minute windows that slide every 5 minutes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.numbers import finite
from feedloom.market.wire import decode_orders
from feedloom.operators.windows import (
    DEFAULT_DELAY,
    SLIDING,
    MergeableAggregates,
    aggregate_windows,
    filter_valid_event_times,
)
from feedloom.sinks.keyed import KeyedSink, KeyedTable, Layout
from feedloom.sources.tables import read_table
from feedloom.streaming.backlog import drain_into_table
from feedloom.streaming.jobs import DEFAULT_TRIGGER, ZERO_INTERVAL_TRIGGER, Job, Stream
from feedloom.streaming.replay import (
    DEFAULT_CUTS,
    CrashAfterWriteSink,
    DeliveryTaggingSink,
    replay_by_arrival,
)
from feedloom.workspace import create_work_folder

log = logging.getLogger(__name__)

STREAM_NAME = "market-orders-agg"

MARKET_ORDER_AGG = Layout(
    "market_order_agg",
    key={
        "symbol": "string",
        "trade_type": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
    },
    values={
        "avg_bid_price": "double",
        "max_bid_price": "double",
        "min_bid_price": "double",
        "avg_order_qty": "double",
        "max_order_qty": "bigint",
        "min_order_qty": "bigint",
        "order_count": "bigint",
    },
)

ORDER_STATISTICS = MergeableAggregates(
    avg_bid_price=("avg", "bid_price"),
    max_bid_price=("max", "bid_price"),
    min_bid_price=("min", "bid_price"),
    avg_order_qty=("avg", "order_quantity"),
    max_order_qty=("max", "order_quantity"),
    min_order_qty=("min", "order_quantity"),
    order_count=("count", "*"),
)


def sliding_statistics(orders: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Compute ``ORDER_STATISTICS`` for batch or streaming orders, ignoring non-finite prices."""
    events = filter_valid_event_times(orders).withColumn(
        "bid_price", finite(F.col("bid_price"))
    )
    keys = ["symbol", "trade_type"]
    return aggregate_windows(events, keys, SLIDING, ORDER_STATISTICS.direct(), delay)


def start_order_aggregates(
    records: DataFrame,
    table: KeyedSink,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    delay: str = DEFAULT_DELAY,
    relaxed: bool = False,
) -> Job:
    """Start a streaming job that aggregates order records into ``table``.

    Each window is written once, when the watermark (max event time minus ``delay``) reaches its
    end. Restarting from the same checkpoint restores open windows without reprocessing records.
    ``relaxed`` also accepts messages with unquoted field names or single quotes.
    """
    window_stats = sliding_statistics(decode_orders(records, relaxed), delay)
    return Stream(STREAM_NAME, checkpoint, trigger_interval).into_table(
        window_stats, table
    )


def market_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order job's sliding-window statistics over the whole archive in batch mode."""
    return sliding_statistics(read_table(spark, data_dir, "market_orders"))


def market_order_agg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topic into the keyed table of sliding-window statistics."""
    return drain_into_table(
        spark, data_dir, "market_topic", start_order_aggregates, MARKET_ORDER_AGG
    )


def market_order_agg_retry(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = DEFAULT_CUTS,
    failing_delivery: int = 2,
) -> DataFrame:
    """Simulate a crash between a batch's write and its checkpoint commit, then restart the job."""
    work_dir = create_work_folder(spark, "order-retry")
    table = KeyedTable.under(
        spark, work_dir, MARKET_ORDER_AGG.with_values(delivery_no="int")
    )
    checkpoint = f"{work_dir}/checkpoint"
    with replay_by_arrival(
        spark, data_dir, "market_topic", cutoffs, ["payload"]
    ) as replay:
        crashing_sink = CrashAfterWriteSink(table, replay, failing_delivery)
        sink = DeliveryTaggingSink(crashing_sink, replay)
        try:
            replay.feed(
                start_order_aggregates(
                    replay.stream(), sink, checkpoint, ZERO_INTERVAL_TRIGGER
                )
            )
        except StreamingQueryException:
            if not crashing_sink.has_crashed:
                raise
            log.info("restarting %s after the drill's crash", STREAM_NAME)
            replay.feed(
                start_order_aggregates(
                    replay.stream(), sink, checkpoint, ZERO_INTERVAL_TRIGGER
                )
            )
    return table.read()
