"""Run the feed jobs and the named queries.

Topics are given as kafka://HOST:PORT or as the folder of a topic table. Result tables are given
as cassandra://KEYSPACE or as a folder, in which each table lies under its own name.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedloom.delimited import inspection
from feedloom.delimited.cells import SEPARATOR
from feedloom.feeds import landing
from feedloom.live.service import run_service
from feedloom.market.aggregates import MARKET_ORDER_AGG, start_order_aggregates
from feedloom.market.archive import start_order_archive
from feedloom.plans.catalog import QUERIES
from feedloom.prices import replay
from feedloom.prices.publishing import Publisher
from feedloom.prices.wire import PRICE_PARTITIONS, PRICE_ROUTING
from feedloom.schemas import FEED_MESSAGE, MARKET_TOPIC, PRICE_TOPIC, SENSOR_TOPIC
from feedloom.sensors.averages import (
    SENSOR_AVERAGES,
    read_open_windows,
    start_sensor_averages,
)
from feedloom.sensors.lines import LINE_MEANS, start_line_means
from feedloom.session import build_session
from feedloom.sinks.files import write_table
from feedloom.sinks.keyed import CompactingSink, KeyedSink, KeyedTable, Layout
from feedloom.sinks.wide_column import WideColumnTable
from feedloom.sources.lines import stream_text
from feedloom.sources.tables import stream_parquet
from feedloom.sources.topics import DEFAULT_PARTITIONS, KafkaTopics, Topics
from feedloom.streaming.jobs import DEFAULT_TRIGGER, UNTIL_DRAINED
from feedloom.streaming.progress import STREAM_PROGRESS
from feedloom.topics.routing import Routing

Options = argparse.Namespace

LAYOUTS = {
    layout.name: layout
    for layout in (SENSOR_AVERAGES, MARKET_ORDER_AGG, LINE_MEANS, STREAM_PROGRESS)
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, by default that of the process's own arguments."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    options.run(options)


def land_feed(options: Options) -> None:
    """Land raw feed messages in their topics, unchanged and unkeyed."""
    spark = _get_or_create_session(options)
    if options.text_of:
        messages = landing.lines_as_messages(
            stream_text(spark, options.source), options.text_of
        )
    else:
        messages = stream_parquet(spark, options.source, FEED_MESSAGE)
    channels = dict(options.channel) or landing.CHANNELS
    topics = _open_topics(spark, options, options.partition_count)
    landing.start_landing(
        messages, channels, topics, options.notices, options.checkpoint, options.trigger
    ).wait()


def sensor_averages(options: Options) -> None:
    """Stream the sensor topic into the table sensor_averages."""
    spark = _get_or_create_session(options)
    records = _open_topics(spark, options).stream(SENSOR_TOPIC)
    table = _table(spark, options, SENSOR_AVERAGES)
    start_sensor_averages(
        records, table, options.quarantine, options.checkpoint, options.trigger
    ).wait()


def order_aggregates(options: Options) -> None:
    """Stream the order topic into the table market_order_agg."""
    spark = _get_or_create_session(options)
    records = _open_topics(spark, options).stream(MARKET_TOPIC)
    table = _table(spark, options, MARKET_ORDER_AGG)
    start_order_aggregates(
        records, table, options.checkpoint, options.trigger, relaxed=options.relaxed
    ).wait()


def archive_orders(options: Options) -> None:
    """Stream the order topic into an archive of typed orders."""
    records = _open_topics(_get_or_create_session(options), options).stream(
        MARKET_TOPIC
    )
    start_order_archive(
        records, options.archive, options.checkpoint, options.trigger, options.relaxed
    ).wait()


def inspect_checkpoint(options: Options) -> None:
    """Report the watermark and the open windows of a stopped sensor-averages job."""
    _write_or_show(
        read_open_windows(_get_or_create_session(options), options.checkpoint), options
    )


def service(options: Options) -> None:
    """Run both window jobs together and record the progress of every batch."""
    spark = _get_or_create_session(options)
    run_service(
        spark,
        _open_topics(spark, options),
        _table(spark, options, SENSOR_AVERAGES),
        _table(spark, options, MARKET_ORDER_AGG),
        options.folder,
        options.trigger,
    )


def line_means(options: Options) -> None:
    """Keep the table sensor_line_means up to date from a stream of text lines."""
    spark = _get_or_create_session(options)
    lines = stream_text(spark, options.source)
    table = _table(spark, options, LINE_MEANS)
    start_line_means(lines, table, options.checkpoint, options.trigger).wait()


def publish_prices(options: Options) -> None:
    """Publish wide price files as one keyed record per date and symbol."""
    spark = _get_or_create_session(options)
    pinned = {key: int(number) for key, number in options.pin} or PRICE_ROUTING.pinned
    topics = _open_topics(spark, options)
    routing = Routing(pinned, options.partition_count)
    publisher = Publisher(spark, topics, options.quarantine, options.topic, routing)
    replace(publisher, stop_on_error=options.stop_on_error).publish(
        options.files, options.in_order
    )


def replay_prices(options: Options) -> None:
    """Read partitions of the price topic from the start and report each price."""
    topics = _open_topics(_get_or_create_session(options), options)
    prices = replay.replay_prices(
        topics, options.quarantine, options.topic, options.partitions
    )
    _write_or_show(prices, options)


def preview(options: Options) -> None:
    """Show the inferred schema and the first rows of delimited files."""
    spark = _get_or_create_session(options)
    table = inspection.read_inferred(
        spark, options.files, options.separator, options.rows
    )
    table.printSchema()
    table.show(options.rows)


def read_table(options: Options) -> None:
    """Report the current rows of a result table in a folder."""
    table = KeyedTable.under(
        _get_or_create_session(options), options.folder, LAYOUTS[options.name]
    )
    _write_or_show(table.read(), options)


def compact_table(options: Options) -> None:
    """Rewrite a result table in a folder with one row per key, while no job writes to it."""
    KeyedTable.under(
        _get_or_create_session(options), options.folder, LAYOUTS[options.name]
    ).compact()


def table_definitions(options: Options) -> None:
    """Print the CQL that creates the window tables in a keyspace."""
    for layout in LAYOUTS.values():
        if layout.holds_windows:
            print(WideColumnTable(options.keyspace, layout).create_statement())


def query(options: Options) -> None:
    """Run a named query on a folder with the standard tables."""
    _write_or_show(
        QUERIES[options.name](_get_or_create_session(options), options.data_dir),
        options,
    )


def list_queries(_: Options) -> None:
    """List the named queries."""
    for name, function in sorted(QUERIES.items()):
        print(f"{name:32} {function.__doc__.splitlines()[0]}")


def _get_or_create_session(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=dict(options.conf))


def _open_topics(
    spark: SparkSession, options: Options, partitions: int = DEFAULT_PARTITIONS
) -> Topics:
    scheme, _, servers = options.topics.partition("://")
    if scheme == "kafka":
        return KafkaTopics(spark, servers, dict(options.broker_option))
    return landing.landing_table(spark, options.topics, partitions)


def _table(spark: SparkSession, options: Options, layout: Layout) -> KeyedSink:
    scheme, _, keyspace = options.tables.partition("://")
    if scheme == "cassandra":
        return WideColumnTable(keyspace, layout)
    table = KeyedTable.under(spark, options.tables, layout)
    return (
        CompactingSink(table, options.compact_above) if options.compact_above else table
    )


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        write_table(rows, options.output)
    else:
        rows.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedloom", description=__doc__)
    _add_key_value_arg(parser, "--conf", "NAME=VALUE", "a Spark setting")
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def command(
        run: Callable[[Options], None], *shared: Callable
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for add_options in shared:
            add_options(added)
        return added

    added = command(land_feed, _add_topics, _add_checkpoint, _add_trigger)
    added.add_argument("source", help="Parquet files of feed messages")
    added.add_argument(
        "--text-of", metavar="CHANNEL", help="or text, a message per line"
    )
    added.add_argument(
        "--notices", required=True, help="folder for status and presence notices"
    )
    _add_key_value_arg(
        added, "--channel", "CHANNEL=TOPIC", "where a channel's messages go"
    )
    added.add_argument("--partition-count", type=int, default=DEFAULT_PARTITIONS)

    topic_to_table = (_add_topics, _add_tables, _add_checkpoint, _add_trigger)
    command(sensor_averages, *topic_to_table, _add_quarantine)
    command(inspect_checkpoint, _add_checkpoint, _add_output)
    command(order_aggregates, *topic_to_table, _add_relaxed)
    added = command(
        archive_orders, _add_topics, _add_checkpoint, _add_trigger, _add_relaxed
    )
    added.add_argument(
        "archive", help="folder for the orders and the quarantined records"
    )

    added = command(service, _add_topics, _add_tables, _add_trigger)
    added.add_argument(
        "--folder", required=True, help="for checkpoints, quarantine and progress"
    )

    added = command(line_means, _add_tables, _add_checkpoint, _add_trigger)
    added.add_argument("source", help="a folder of text files, or socket://HOST:PORT")

    added = command(publish_prices, _add_topics)
    added.add_argument("files", help="a file, folder or pattern")
    added.add_argument(
        "--quarantine", required=True, help="folder for unreadable lines"
    )
    added.add_argument("--topic", default=PRICE_TOPIC)
    added.add_argument("--partition-count", type=int, default=PRICE_ROUTING.partitions)
    added.add_argument(
        "--in-order", action="store_true", help="number records by file and line"
    )
    added.add_argument(
        "--stop-on-error", action="store_true", help="a bad line stops the run"
    )
    _add_key_value_arg(
        added, "--pin", "SYMBOL=PARTITION", "a symbol with a partition of its own"
    )

    added = command(replay_prices, _add_topics, _add_quarantine, _add_output)
    added.add_argument("--topic", default=PRICE_TOPIC)
    added.add_argument("--partitions", type=int, nargs="+", default=PRICE_PARTITIONS)

    added = command(preview)
    added.add_argument("files", help="a file, folder or pattern")
    added.add_argument("--separator", default=SEPARATOR)
    added.add_argument("--rows", type=int, default=inspection.PREVIEW_ROWS)

    for added in (command(read_table, _add_output), command(compact_table)):
        added.add_argument("folder")
        added.add_argument("name", choices=LAYOUTS)

    command(table_definitions).add_argument("keyspace")

    added = command(query, _add_output)
    added.add_argument("name", choices=QUERIES, metavar="name", help="see list-queries")
    added.add_argument("data_dir")

    command(list_queries)
    return parser


def _add_topics(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topics", required=True, help="kafka://HOST:PORT, or a folder"
    )
    _add_key_value_arg(
        parser, "--broker-option", "NAME=VALUE", "an option of Spark's Kafka connector"
    )


def _add_tables(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="cassandra://KEYSPACE, or a folder"
    )
    parser.add_argument(
        "--compact-above", type=int, metavar="WRITES", help="for a Parquet table"
    )


def _add_relaxed(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--relaxed", action="store_true", help="read bare names and single quotes"
    )


def _add_quarantine(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", help="folder for invalid records, which else are an error"
    )


def _add_checkpoint(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder for progress and state"
    )


def _add_trigger(parser: argparse.ArgumentParser) -> None:
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument("--trigger", default=DEFAULT_TRIGGER, help="default: %(default)s")
    pace.add_argument(
        "--until-drained",
        dest="trigger",
        action="store_const",
        const=UNTIL_DRAINED,
        help="work off what is waiting, then end",
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows to this new Parquet table")
    parser.add_argument("--rows", type=int, default=20, help="or show so many of them")


def _add_key_value_arg(
    parser: argparse.ArgumentParser, flag: str, form: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    described = f"{meaning}; may be repeated"
    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar=form, help=described
    )
