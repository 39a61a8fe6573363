"""Parse and format numbers. Invalid input returns null, whether or not ANSI mode is on.

Spark's own casts accept more than the feeds allow (hexadecimal, ``inf``, padding), so each parser
validates the format before it casts.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_PADDING = r"[\x00-\x20]*"

# Decimals of up to 15 digits round-trip through a double, and no double needs more than 17.
_DOUBLE_DIGITS = (15, 16, 17)
_LONG_DIGITS = 19


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and +/-Infinity, and null for null."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite(value: Column) -> Column:
    """Replace NaN and +/-Infinity with null, which aggregates ignore."""
    return F.when(is_finite(value), value)


def read_bigint(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))


def read_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer. A range check costs far less than a failed cast."""
    value = read_bigint(text)
    return F.when(value.between(-(2**31), 2**31 - 1), value).cast("int")


def read_decimal(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, with no padding or suffix."""
    return finite(F.when(text.rlike(rf"\A[+-]?{_DECIMAL}\z"), text.try_cast("double")))


def read_measurement(text: Column) -> Column:
    """Parse a number in the feed format, allowing padding, a d or f suffix, NaN and Infinity."""
    pattern = rf"\A{_PADDING}[+-]?(?:{_DECIMAL}[dDfF]?|NaN|Infinity){_PADDING}\z"
    return F.when(text.rlike(pattern), text.try_cast("double"))


def read_whole_value(text: Column) -> Column:
    """Parse a JSON number that is integral and fits in 64 bits: ``7``, ``7.0`` or ``1.5e9``."""
    num_digits = F.length(_significant_digits(text))
    fits_exactly = (num_digits <= _LONG_DIGITS) & F.abs(
        text.try_cast("double")
    ).between(1, 1e19)
    as_decimal = F.when(fits_exactly, text).try_cast("decimal(38,18)")
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(num_digits == 0, 0).when(
            as_decimal % 1 == 0, as_decimal.try_cast("bigint")
        ),
    )


def format_shortest_decimal(value: Column) -> Column:
    """Format a double as the shortest decimal that round-trips: ``201.0``, ``1.5E7``, ``NaN``.

    Java before version 19 prints extra digits for some very large and very small numbers (2e23
    becomes 1.9999999999999998E23), so long scientific notation is retried at lower precision.
    """
    text = value.cast("string")

    def try_format(precision: int) -> Column:
        padded = F.format_string(f"%.{precision - 1}E", value)
        trimmed = F.regexp_replace(padded, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2")
        return F.when(padded.try_cast("double") == value, trimmed)

    is_long = text.contains("E") & (
        F.length(_significant_digits(text)) > min(_DOUBLE_DIGITS)
    )
    return F.when(
        is_long, F.coalesce(*map(try_format, _DOUBLE_DIGITS), text)
    ).otherwise(text)


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|[-.]", ""), F.lit("0"))
