"""Audit feed deliveries by outcome, including those that the landing job silently drops."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds.landing import CHANNELS, NOTICE_KINDS
from feedloom.functions.times import utc_hour
from feedloom.sources.tables import read_table


def count_deliveries(
    messages: DataFrame, channels: Mapping[str, str] = CHANNELS
) -> DataFrame:
    """Count total and duplicate deliveries per UTC hour, channel and ``outcome``."""
    outcome = (
        F.when(F.col("kind").isin(*NOTICE_KINDS), "notice")
        .when(F.col("kind") != "message", "unknown_kind")
        .when(
            F.isnull("channel") | ~F.col("channel").isin(*channels), "unmapped_channel"
        )
        .when(F.isnull("body"), "no_body")
        .otherwise("landed")
    )
    hour = utc_hour(F.col("published_at")).alias("hour_start")
    return messages.groupBy(hour, "channel", outcome.alias("outcome")).agg(
        F.expr("count(*) AS delivery_count"),
        F.expr("count(*) - count(DISTINCT message_id) AS repeat_count"),
    )


def feed_delivery_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly feed deliveries by outcome: landed, recorded as a notice or dropped."""
    return count_deliveries(read_table(spark, data_dir, "feed_messages"))
