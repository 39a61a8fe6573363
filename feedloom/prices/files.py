"""Parse wide price files: a header, then lines with a date and one price per symbol, by position.

Headers are inconsistent and unreliable, so they are skipped. Lines are split on every comma with
no quote handling, and fields after the last price are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.numbers import finite, read_measurement
from feedloom.functions.staging import with_computed
from feedloom.operators.latest import get_latest_records
from feedloom.prices.wire import FILE_SYMBOLS
from feedloom.sinks.files import write_table
from feedloom.sources.tables import read_for_decoding
from feedloom.workspace import create_work_folder

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_ORDINALS = {1: "first", 2: "second"}


def validate_lines(
    lines_df: DataFrame, symbols: Sequence[str] = FILE_SYMBOLS
) -> DataFrame:
    """Parse data lines into ``price_date`` and a ``prices`` array, with a ``reason`` if invalid."""
    positions = range(1, len(symbols) + 1)
    fields = F.split("line_text", ",", len(symbols) + 2)
    split_df = with_computed(lines_df.filter("line_no != 1"), fields=fields)
    prices = F.array(*(finite(read_measurement(F.get("fields", n))) for n in positions))

    reason = F.when(F.size("fields") <= len(symbols), "short_line")
    for n in positions:
        reason_code = (
            f"bad_{_ORDINALS[n]}_price" if n in _ORDINALS else f"bad_price_{n}"
        )
        reason = reason.when(F.get("prices", n - 1).isNull(), reason_code)
    date = F.btrim(F.get("fields", 0), F.lit(_TRIM_CHARS))
    parsed_df = with_computed(split_df, prices=prices)
    return parsed_df.withColumns({"price_date": date, "reason": reason}).drop("fields")


def unpivot_prices(
    validated_df: DataFrame, symbols: Sequence[str] = FILE_SYMBOLS
) -> DataFrame:
    """Return a row per valid line and symbol: file, line, ``price_date``, ``symbol``, ``price``."""
    price_structs = [
        F.struct(F.lit(symbol).alias("symbol"), F.get("prices", n).alias("price"))
        for n, symbol in enumerate(symbols)
    ]
    valid_df = validated_df.filter("reason IS NULL")
    return valid_df.select(
        "file_id", "line_no", "price_date", F.inline(F.array(*price_structs))
    )


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line_text"
    )


def find_conflicting_prices(prices_df: DataFrame) -> DataFrame:
    """Return (date string, symbol) pairs with conflicting prices, and the last line's price."""
    aggregates = [
        F.expr("min(price) AS low_price"),
        F.expr("max(price) AS high_price"),
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT file_id) AS file_count"),
    ]
    latest_df = get_latest_records(
        prices_df,
        ["price_date", "symbol"],
        ["file_id", "line_no"],
        ["price"],
        aggregates,
    )
    return latest_df.filter("low_price < high_price").withColumnRenamed(
        "price", "last_price"
    )


def price_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the invalid price file lines with their rejection reasons."""
    rejects_df = bad_lines(
        validate_lines(read_for_decoding(spark, data_dir, "price_lines"))
    )
    return write_table(
        rejects_df, f"{create_work_folder(spark, 'price-validation')}/rejects"
    )


def price_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which overlapping price files conflict, to be resolved before publishing."""
    return find_conflicting_prices(price_wide_to_long(spark, data_dir))


def price_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide price files into one typed row per line and symbol."""
    return unpivot_prices(
        validate_lines(read_for_decoding(spark, data_dir, "price_lines"))
    )
