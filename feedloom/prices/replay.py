"""Price topic consumers: replay, price table upserts, wide-format export and routing audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.latest import get_latest_records
from feedloom.prices import wire
from feedloom.schemas import PRICE_TOPIC
from feedloom.sinks.files import write_batch, write_delimited
from feedloom.sinks.keyed import KeyedSink, KeyedTable, Layout
from feedloom.sources.tables import read_for_decoding, read_table, table_path
from feedloom.sources.topics import RecordedTopics, TopicSource, filter_partitions
from feedloom.streaming.backlog import backlog
from feedloom.streaming.jobs import DEFAULT_TRIGGER, UNTIL_DRAINED, Job, Stream
from feedloom.topics.routing import Routing
from feedloom.workspace import materialize, create_work_folder

PRICES = Layout(
    "prices",
    key={"symbol": "string", "price_date": "string"},
    values={"price": "double", "changes": "bigint"},
)

_KEY_TEXT = "string(record_key) AS record_key"


def replay_prices(
    topics: TopicSource,
    quarantine: str | None,
    topic: str = PRICE_TOPIC,
    partitions: Sequence[int] = wire.PRICE_PARTITIONS,
) -> DataFrame:
    """Read prices from the earliest offsets of ``partitions``, quarantining invalid records.

    Offsets are not committed, so a second replay returns the same rows. If ``quarantine`` is
    None, an invalid record fails the query.
    """
    records = topics.read(topic, partitions)
    if quarantine is not None:
        write_batch(wire.get_rejected_prices(records), quarantine)
    prices = wire.decode_prices(
        records, on_error="fail" if quarantine is None else "skip"
    )
    return prices.selectExpr(
        "partition_no", "record_offset", _KEY_TEXT, "price_date", "symbol", "price"
    )


def get_latest_prices(records: DataFrame) -> DataFrame:
    """Return the latest ``price`` and the number of ``changes`` per symbol and date string.

    Records are ranked by ``arrived_at``, then partition, then offset, regardless of delivery order.
    """
    return get_latest_records(
        wire.decode_prices(records),
        keys=["symbol", "price_date"],
        order=["arrived_at", "partition_no", "record_offset"],
        values=["price"],
        also=[F.expr("count(*) AS changes")],
    )


def seed_price_table(prices: DataFrame, table: KeyedSink) -> None:
    """Upsert the most recently loaded price per symbol and date, with ``changes`` set to 0."""
    latest_prices = get_latest_records(prices, [*PRICES.key], ["price_id"], ["price"])
    table.upsert(latest_prices.withColumn("changes", F.lit(0)))


def start_price_upserts(
    records: DataFrame,
    table: KeyedSink,
    quarantine: str,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    partitions: Sequence[int] = wire.PRICE_PARTITIONS,
) -> Job:
    """Upsert new and revised prices from a stream of price records. Rows are never deleted."""
    records = filter_partitions(records, partitions)
    upsert_config = Stream("stock-prices-upsert", checkpoint, trigger_interval)
    quarantine_config = Stream("stock-prices-quarantine", checkpoint, trigger_interval)
    return upsert_config.into_table(
        get_latest_prices(records), table, mode="update"
    ).then(
        lambda: quarantine_config.into_files(
            wire.get_rejected_prices(records), quarantine
        )
    )


def wide_prices(
    records: DataFrame, symbols: Sequence[str] = wire.FILE_SYMBOLS
) -> DataFrame:
    """Pivot to one row per date string, with each symbol's latest price and a record count."""
    symbol, price = F.col("symbol"), F.col("price")
    return (
        get_latest_prices(records)
        .filter(symbol.isin(*symbols))
        .groupBy("price_date")
        .agg(
            *(
                F.max(F.when(symbol == s, price)).alias(f"{s.lower()}_price")
                for s in symbols
            ),
            F.expr("sum(changes) AS record_count"),
        )
    )


def export_wide_file(
    records: DataFrame, path: str, symbols: Sequence[str] = wire.FILE_SYMBOLS
) -> DataFrame:
    """Write the result of ``wide_prices`` as CSV files with a header, and return it."""
    wide_df = materialize(wide_prices(records, symbols), "wide-prices")
    export_df = wide_df.drop("record_count").toDF(
        "date", *(f"{symbol} price" for symbol in symbols)
    )
    write_delimited(export_df.sortWithinPartitions("date"), path)
    return wide_df


def find_misrouted_records(
    records: DataFrame, routing: Routing = wire.PRICE_ROUTING
) -> DataFrame:
    """Return records in the wrong partition for their key, or whose key and symbol differ."""
    return (
        wire.validate_prices(records)
        .withColumn("expected_partition", routing.partition_of(F.col("record_key")))
        .selectExpr(
            "partition_no",
            "record_offset",
            _KEY_TEXT,
            "if(reason IS NULL, symbol, null) AS symbol",
            "expected_partition",
            "partition_no != expected_partition AS misrouted",
        )
        .withColumn(
            "key_mismatch", F.expr("symbol IS NOT NULL AND NOT record_key <=> symbol")
        )
        .filter("misrouted OR key_mismatch")
    )


def _open_recorded_topic(spark: SparkSession, data_dir: str) -> RecordedTopics:
    return RecordedTopics(spark, {PRICE_TOPIC: table_path(data_dir, "price_topic")})


def price_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay partitions 0 and 1 of the price topic and return each price with its partition."""
    return replay_prices(
        _open_recorded_topic(spark, data_dir),
        create_work_folder(spark, "price-quarantine"),
    )


def price_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new and revised prices into the price table, keeping the latest revision per key."""
    work_dir = create_work_folder(spark, "price-table")
    table = KeyedTable.under(spark, work_dir, PRICES)
    seed_price_table(read_table(spark, data_dir, "stock_prices"), table)
    baseline_version = table.last_write()
    with backlog(spark, data_dir, "price_topic") as records:
        start_price_upserts(
            records,
            table,
            f"{work_dir}/quarantine",
            f"{work_dir}/checkpoint",
            UNTIL_DRAINED,
        ).wait()
    return table.read_changes(baseline_version)


def price_long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a wide-format price file from the topic, using the latest prices for each date."""
    records = _open_recorded_topic(spark, data_dir).read(
        PRICE_TOPIC, wire.PRICE_PARTITIONS
    )
    return export_wide_file(
        records, f"{create_work_folder(spark, 'price-export')}/prices"
    )


def price_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price records in the wrong partition, or whose key does not match their symbol."""
    return find_misrouted_records(read_for_decoding(spark, data_dir, "price_topic"))
