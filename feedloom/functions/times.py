"""Event time and period helpers, based on epoch seconds and independent of session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 2199-12-31 23:59:59 UTC. Timestamps after this, or before 1970, indicate a faulty clock.
LAST_EVENT_SECOND = 7_258_118_399

_UNIT_SECONDS = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY}


def duration_seconds(text: str) -> int:
    """Parse a duration such as ``"15 minutes"`` or ``"1 day"`` into seconds."""
    match = re.fullmatch(r"(\d+) +(second|minute|hour|day)s?", text.strip().lower())
    if not match:
        raise ValueError(
            f"{text!r} is not a duration in seconds, minutes, hours or days"
        )
    return int(match[1]) * _UNIT_SECONDS[match[2]]


def is_valid_event_time(seconds: Column) -> Column:
    """Check that epoch seconds fall in the years 1970 to 2199. Supports predicate pushdown."""
    return seconds.between(0, LAST_EVENT_SECOND)


def event_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the valid event time range."""
    return F.when(is_valid_event_time(seconds), F.timestamp_seconds(seconds))


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round ``seconds`` down to the start of its epoch-aligned tumbling window."""
    return seconds - F.pmod(seconds, F.lit(period_seconds))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_start(F.unix_seconds(timestamp), HOUR))


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to days since 1970-01-01 UTC."""
    return F.floor(seconds / DAY).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day(F.unix_seconds(timestamp)))


def utc_offset(seconds: Column, zone: str) -> Column:
    """Return the UTC offset of ``zone``, in seconds, at the given epoch second."""
    return (
        F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))
        - seconds
    )


def format_local_time(seconds: Column, offset: Column) -> Column:
    """Format the local time ``offset`` seconds ahead of UTC as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + F.expr("INTERVAL '1' SECOND") * (seconds + offset)).cast("string")


def is_ambiguous_local_time(seconds: Column, offset: Column, zone: str) -> Column:
    """Check whether the local time occurs twice in ``zone``, as when daylight saving time ends.

    The other occurrence can only have the UTC offset in effect a day earlier or a day later.
    """

    def repeats_at_offset(other: Column) -> Column:
        return (other != offset) & (utc_offset(seconds + offset - other, zone) == other)

    offset_before, offset_after = (
        utc_offset(seconds + shift, zone) for shift in (-DAY, DAY)
    )
    return repeats_at_offset(offset_before) | repeats_at_offset(offset_after)
