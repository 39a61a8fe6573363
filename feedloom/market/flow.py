"""Order-flow reports: OHLC bars, rankings, trade type mix, surges, quantiles and local times."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import times
from feedloom.functions.numbers import is_finite
from feedloom.functions.times import HOUR, MINUTE, period_start
from feedloom.operators.series import OWNED, split_into_blocks
from feedloom.operators.windows import (
    SLIDING,
    MergeableAggregates,
    TimeWindowSpec,
    aggregate_panes,
    filter_valid_event_times,
)
from feedloom.sources.tables import read_table

TRADE_TYPES = ("limit", "market", "day", "stop", "fill or kill", "good till cancel")
EXCHANGE_ZONE = "America/New_York"

# At this accuracy, the rank error of a quantile is at most 0.1% of the group's row count.
QUANTILE_ACCURACY = 1000


def filter_orders_with_symbol(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null symbol and a valid event time."""
    return filter_valid_event_times(orders).filter("symbol IS NOT NULL")


def filter_priced_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null symbol, a valid event time and a finite price."""
    return filter_orders_with_symbol(orders).filter(is_finite(F.col("bid_price")))


def price_bars(orders: DataFrame, period_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute OHLCV bars and the volume-weighted average price (VWAP) per symbol and period.

    Only orders with a positive price and quantity are included. Ties within the same second are
    broken by order id.
    """
    vwap = F.expr("sum(bid_price * order_quantity) / sum(double(order_quantity))")
    return (
        filter_priced_orders(orders)
        .filter("bid_price > 0 AND order_quantity > 0")
        .groupBy("symbol", _period(period_seconds).alias("start_time"))
        .agg(
            F.expr("min_by(bid_price, (epoch_seconds, order_id)) AS open_price"),
            F.expr("max(bid_price) AS high_price"),
            F.expr("min(bid_price) AS low_price"),
            F.expr("max_by(bid_price, (epoch_seconds, order_id)) AS close_price"),
            F.expr("try_sum(order_quantity) AS volume"),
            vwap.alias("weighted_price"),
            F.expr("count(*) AS order_count"),
        )
    )


def top_symbols(
    orders: DataFrame, top_n: int = 10, window_spec: TimeWindowSpec = SLIDING
) -> DataFrame:
    """Return the top symbols by order volume in each window, with their share of the total.

    Each task keeps only its local top N, so ranking never collects all of a window's symbols.
    A volume that overflows 64 bits is null, as in ``price_bars``, but its rank and share are
    still correct.
    """
    valid_orders = filter_orders_with_symbol(orders).filter("order_quantity > 0")
    decimal_quantity = "cast(order_quantity AS decimal(19,0))"
    symbol_aggs = MergeableAggregates(
        volume=("sum", decimal_quantity), order_count=("count", "*")
    )
    total_aggs = MergeableAggregates(total=("sum", "double(order_quantity)"))
    totals = aggregate_panes(valid_orders, [], window_spec, total_aggs)
    rank_window = Window.partitionBy("start_time").orderBy(F.desc("volume"), "symbol")
    return (
        aggregate_panes(valid_orders, ["symbol"], window_spec, symbol_aggs)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(totals.drop("end_time"), "start_time")
        .select(
            "start_time",
            "end_time",
            "place",
            "symbol",
            "volume",
            "order_count",
            "total",
        )
        .withColumn("volume_share", F.expr("volume / total"))
        .withColumn("volume", F.col("volume").try_cast("bigint"))
        .drop("total")
    )


def trade_type_mix(orders: DataFrame) -> DataFrame:
    """Count orders by trade type per symbol and hour, ignoring ASCII case and space padding."""
    normalized_type = F.translate(
        F.trim("trade_type"), string.ascii_uppercase, string.ascii_lowercase
    )
    kind = F.col("kind")
    return (
        filter_orders_with_symbol(orders)
        .withColumn("kind", normalized_type)
        .groupBy("symbol", _period(HOUR).alias("hour_start"))
        .agg(
            *(
                F.count_if(kind == t).alias(f"{t.replace(' ', '_')}_count")
                for t in TRADE_TYPES
            ),
            F.count_if(kind.isNull() | ~kind.isin(*TRADE_TYPES)).alias("other_count"),
            F.expr("count(*) AS order_count"),
        )
    )


def order_surges(
    orders: DataFrame, factor: float = 4, min_orders: int = 5
) -> DataFrame:
    """Find 5-minute periods with over ``factor`` times the symbol's prior-hour mean order count."""
    period_seconds = 5 * MINUTE
    start_seconds = period_start(F.col("epoch_seconds"), period_seconds).alias("at")
    period_counts = (
        filter_orders_with_symbol(orders)
        .groupBy("symbol", start_seconds)
        .agg(F.expr("count(*) AS order_count"))
    )
    padded_df, block_keys = split_into_blocks(
        period_counts, ["symbol"], "at", before=HOUR
    )
    lookback_window = (
        Window.partitionBy(*block_keys).orderBy("at").rangeBetween(-HOUR, -1)
    )
    count = F.col("order_count")
    prior_count = F.col("prior_hour_count")
    return (
        padded_df.withColumn(
            "prior_hour_count", F.zeroifnull(F.sum(count).over(lookback_window))
        )
        .filter(
            F.col(OWNED)
            & (count >= min_orders)
            & (count * (HOUR // period_seconds) > prior_count * factor)
        )
        .select(
            "symbol", F.timestamp_seconds("at").alias("start_time"), count, prior_count
        )
    )


def bid_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th bid price percentiles per symbol and hour."""
    percentiles = F.percentile_approx("bid_price", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        filter_priced_orders(orders)
        .groupBy("symbol", _period(HOUR).alias("hour_start"))
        .agg(F.expr("count(*) AS order_count"), percentiles.alias("points"))
        .selectExpr(
            "* EXCEPT (points)",
            "points[0] AS p05",
            "points[1] AS p50",
            "points[2] AS p95",
        )
    )


def find_frequent_symbols(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each hour's heavy hitters: all symbols with at least ``min_share`` of the orders.

    Symbols with less than half that share are never returned. One frequent-items sketch per hour
    replaces exact per-symbol counts. A sketch tracking n items has an error below 3/n of the
    hour's orders regardless of row order, which here is a fifth of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(15 / min_share)
    return (
        filter_orders_with_symbol(orders)
        .groupBy(_period(HOUR).alias("hour_start"))
        .agg(
            F.expr(f"approx_top_k(symbol, {top_k}, {max_items_tracked}) AS frequent"),
            F.expr("count(*) AS hour_total"),
        )
        .selectExpr(
            "hour_start", "inline(frequent) AS (symbol, order_estimate)", "hour_total"
        )
        .filter(F.col("order_estimate") >= F.col("hour_total") * (0.75 * min_share))
    )


def add_local_times(orders: DataFrame, time_zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Return each order's event time, its local time in ``time_zone`` and a DST ambiguity flag."""
    seconds = F.col("seconds")
    offset = F.col("offset")
    return (
        orders.withColumn("event_time", times.event_time(F.col("epoch_seconds")))
        .withColumn("seconds", F.unix_seconds("event_time"))
        .withColumn("offset", times.utc_offset(seconds, time_zone))
        .select(
            "order_id",
            "event_time",
            times.format_local_time(seconds, offset).alias("local_text"),
            (offset / MINUTE).cast("int").alias("utc_offset_minutes"),
            times.is_ambiguous_local_time(seconds, offset, time_zone).alias(
                "ambiguous"
            ),
        )
    )


def _period(period_seconds: int) -> Column:
    return F.timestamp_seconds(period_start(F.col("epoch_seconds"), period_seconds))


def market_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-minute OHLCV bars and the volume-weighted average price per symbol."""
    return price_bars(read_table(spark, data_dir, "market_orders"))


def market_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by order volume in each sliding window."""
    return top_symbols(read_table(spark, data_dir, "market_orders"))


def market_trade_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by trade type for each symbol and hour."""
    return trade_type_mix(read_table(spark, data_dir, "market_orders"))


def market_order_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5-minute periods where a symbol's order rate spikes relative to the previous hour."""
    return order_surges(read_table(spark, data_dir, "market_orders"))


def bid_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's hourly median bid price and its 5th and 95th percentiles."""
    return bid_quantiles(read_table(spark, data_dir, "market_orders"))


def heavy_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that dominate each hour's order flow and would cause partition skew."""
    return find_frequent_symbols(read_table(spark, data_dir, "market_orders"))


def order_local_times(
    spark: SparkSession, data_dir: str, time_zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Return orders with their event time and local time, disambiguating the repeated DST hour."""
    return add_local_times(read_table(spark, data_dir, "market_orders"), time_zone)
