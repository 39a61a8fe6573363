"""Analysis of daily closing prices.

Prices are first deduplicated to one close per symbol and day. This bounds a symbol's row count by
the number of calendar days, however often it was loaded, so window partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import is_finite
from feedloom.functions.staging import with_computed
from feedloom.operators.correlation import LinkRule, find_correlated_groups
from feedloom.operators.joins import salted_left_join
from feedloom.operators.latest import get_latest_records
from feedloom.sources.tables import read_table
from feedloom.workspace import materialize

COMOVING = LinkRule(min_correlation=0.8, min_common=40)


def get_daily_closes(prices_df: DataFrame) -> DataFrame:
    """Return the last valid price loaded per ``symbol`` and ``close_date`` as ``close_price``.

    A valid price is finite and positive, with a real date in strict ``yyyy-MM-dd`` format.
    """
    raw_date = F.col("price_date")
    date = F.when(
        raw_date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), raw_date.try_cast("date")
    )
    valid_df = prices_df.filter(is_finite(F.col("price")) & (F.col("price") > 0))
    dated_df = with_computed(valid_df, close_date=date).filter("close_date IS NOT NULL")
    closes_df = get_latest_records(
        dated_df, ["symbol", "close_date"], ["price_id"], ["price"]
    )
    return closes_df.withColumnRenamed("price", "close_price")


def compute_moving_statistics(closes_df: DataFrame, window_size: int = 20) -> DataFrame:
    """Add the simple return, plus the moving average and volatility over ``window_size`` closes."""
    symbol_window = Window.partitionBy("symbol").orderBy("close_date")
    frame = symbol_window.rowsBetween(1 - window_size, 0)
    row_num = F.row_number().over(symbol_window)
    simple_return = F.col("close_price") / F.lag("close_price").over(symbol_window) - 1
    return closes_df.withColumn("simple_return", simple_return).withColumns(
        {
            "moving_avg": F.when(
                row_num >= window_size, F.avg("close_price").over(frame)
            ),
            "volatility": F.when(
                row_num > window_size, F.stddev_samp("simple_return").over(frame)
            ),
        }
    )


def compute_max_drawdowns(closes_df: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates."""
    symbol_window = Window.partitionBy("symbol").orderBy("close_date")
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trough = F.expr(
        "min(struct(close_price / peak - 1 AS change, close_date AS date, peak))"
    )
    at_peak = "close_price >= trough.peak AND trough.change < 0"
    return (
        closes_df.withColumn("peak", F.max("close_price").over(symbol_window))
        .withColumn("trough", trough.over(full_window))
        .groupBy("symbol")
        .agg(
            F.expr("abs(min(trough.change)) AS max_drawdown"),
            F.expr(f"min(close_date) FILTER (WHERE {at_peak}) AS peak_date"),
            F.expr("min(trough.date) FILTER (WHERE trough.change < 0) AS trough_date"),
            F.expr(
                f"min(close_date) FILTER (WHERE {at_peak} AND close_date > trough.date)"
            ).alias("recovery_date"),
        )
    )


def find_comoving_groups(closes_df: DataFrame, rule: LinkRule = COMOVING) -> DataFrame:
    """Return each symbol's link count and connected component, labelled by its minimum symbol.

    Two symbols are linked if their returns between consecutive calendar days are correlated.
    """
    closes_df = materialize(closes_df, "closes")
    symbol_window = Window.partitionBy("symbol").orderBy("close_date")
    is_next_day = F.datediff("close_date", F.lag("close_date").over(symbol_window)) == 1
    daily_return = F.when(
        is_next_day, F.col("close_price") / F.lag("close_price").over(symbol_window) - 1
    )
    daily_df = closes_df.withColumns(
        {"day": F.unix_date("close_date"), "change": daily_return}
    )
    returns_df = daily_df.filter(is_finite(F.col("change")))

    groups_df = materialize(
        find_correlated_groups(returns_df, "symbol", "day", "change", rule), "linked"
    )
    sizes_df = groups_df.groupBy("root").count()
    sized_groups_df = salted_left_join(
        groups_df, sizes_df, ["root"], key_counts=sizes_df, row_id="symbol"
    )
    return (
        closes_df.select("symbol")
        .distinct()
        .join(sized_groups_df, "symbol", "left")
        .selectExpr(
            "symbol",
            "nvl(link_count, 0) AS link_count",
            "nvl(root, symbol) AS group_symbol",
            "nvl(count, 1) AS group_size",
        )
    )


def price_moving_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's returns, 20-close moving average and moving volatility."""
    return compute_moving_statistics(
        get_daily_closes(read_table(spark, data_dir, "stock_prices"))
    )


def price_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return compute_max_drawdowns(
        get_daily_closes(read_table(spark, data_dir, "stock_prices"))
    )


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols linked by correlated daily returns, directly or transitively."""
    return find_comoving_groups(
        get_daily_closes(read_table(spark, data_dir, "stock_prices"))
    )
