"""Event-time windows: half-open, epoch-aligned, and identical in batch and streaming."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import (
    MINUTE,
    duration_seconds,
    event_time,
    is_valid_event_time,
    period_start,
)


@dataclass(frozen=True)
class TimeWindowSpec:
    """Windows that last ``length`` seconds and start every ``slide`` seconds."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @classmethod
    def of(cls, length: str, slide: str | None = None) -> TimeWindowSpec:
        """Build from durations such as ``"15 minutes"``. Omit ``slide`` for tumbling windows."""
        return cls(
            duration_seconds(length),
            duration_seconds(length if slide is None else slide),
        )

    @property
    def pane(self) -> int:
        """Pane length in seconds: the longest period that never crosses a window boundary."""
        return math.gcd(self.length, self.slide)

    def over(self, ts_col: Column | str) -> Column:
        return F.window(ts_col, f"{self.length} seconds", f"{self.slide} seconds")

    def starts(self, epoch_seconds: Column) -> Column:
        """Return an array with the start second of every window containing ``epoch_seconds``."""
        first_start = period_start(
            epoch_seconds + (self.slide - self.length), self.slide
        )
        return F.sequence(first_start, epoch_seconds, F.lit(self.slide))


SLIDING = TimeWindowSpec(15 * MINUTE, 5 * MINUTE)
QUARTER_HOURS = TimeWindowSpec(15 * MINUTE, 15 * MINUTE)

# How far the watermark lags behind the maximum event time seen.
DEFAULT_DELAY = "5 minutes"

_MERGE_FUNCTIONS = {"min": "min", "max": "max", "sum": "sum", "count": "sum"}


class MergeableAggregates:
    """Aggregates that can be computed directly or merged from partial aggregates.

    Each is given as ``result=(function, column)``, with ``avg``, ``min``, ``max``, ``sum`` or
    ``count`` as the function. The partial state of an average is a sum and a count.
    """

    def __init__(self, **agg_specs: tuple[str, str]) -> None:
        self._results = agg_specs
        self._parts: dict[str, tuple[str, str]] = {}
        for name, (function, column) in agg_specs.items():
            if function == "avg":
                self._parts[f"{name}_sum"] = ("sum", f"double({column})")
                self._parts[f"{name}_count"] = ("count", column)
            elif function in _MERGE_FUNCTIONS:
                self._parts[name] = (function, column)
            else:
                raise ValueError(f"{function} can't be combined from parts")

    def direct(self) -> list[Column]:
        """Return expressions that aggregate rows directly into final results."""
        return [
            F.expr(f"{f}({column}) AS {name}")
            for name, (f, column) in self._results.items()
        ]

    def partial(self) -> list[Column]:
        """Return expressions that compute partial aggregates from rows."""
        return [
            F.expr(f"{f}({column}) AS {name}")
            for name, (f, column) in self._parts.items()
        ]

    def merged(self) -> list[Column]:
        """Return expressions that merge partial aggregates."""
        return [
            F.expr(f"{_MERGE_FUNCTIONS[f]}({name}) AS {name}")
            for name, (f, _) in self._parts.items()
        ]

    def final(self) -> list[Column]:
        """Return expressions that compute final results from partial aggregates."""
        return [
            F.expr(
                f"try_divide({name}_sum, {name}_count) AS {name}"
                if f == "avg"
                else name
            )
            for name, (f, _) in self._results.items()
        ]


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` from ``epoch_seconds``, or null if it is not a valid event time."""
    return df.withColumn("event_time", event_time(F.col("epoch_seconds")))


def filter_valid_event_times(df: DataFrame) -> DataFrame:
    """Keep rows whose ``epoch_seconds`` is a valid event time and add it as ``event_time``."""
    seconds = F.col("epoch_seconds")
    valid_df = df.filter(is_valid_event_time(seconds))
    return valid_df.withColumn("event_time", F.timestamp_seconds(seconds))


def aggregate_windows(
    events_df: DataFrame,
    keys: Sequence[str],
    window_spec: TimeWindowSpec,
    aggregates: Sequence[Column],
    delay: str = DEFAULT_DELAY,
) -> DataFrame:
    """Aggregate per key and non-empty ``event_time`` window (``start_time`` to ``end_time``).

    In streaming, the watermark lags by ``delay``; in batch, no rows are late. Each task partially
    aggregates before the shuffle, so a hot key shuffles only one row per window and task.
    """
    grouped = events_df.withWatermark("event_time", delay).groupBy(
        *keys, window_spec.over("event_time")
    )
    return flatten_window(grouped.agg(*aggregates))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``start_time`` and ``end_time``."""
    bounds = ["window.start AS start_time", "window.end AS end_time"]
    columns = [bounds if name == "window" else [f"`{name}`"] for name in df.columns]
    return df.selectExpr(*(column for group in columns for column in group))


def aggregate_panes(
    events_df: DataFrame,
    keys: Sequence[str],
    window_spec: TimeWindowSpec,
    aggregates: MergeableAggregates,
) -> DataFrame:
    """Compute the batch equivalent of ``aggregate_windows``, processing each event only once.

    Events are pre-aggregated into panes, which are then exploded into their overlapping windows.
    The second shuffle pays off when a pane contains many events or belongs to many windows.
    """
    pane_start = period_start(F.unix_seconds("event_time"), window_spec.pane).alias(
        "_pane"
    )
    panes_df = events_df.groupBy(*keys, pane_start).agg(*aggregates.partial())
    exploded_df = panes_df.withColumn(
        "_start", F.explode(window_spec.starts(F.col("_pane")))
    )
    return (
        exploded_df.groupBy(*keys, "_start")
        .agg(*aggregates.merged())
        .select(
            *keys,
            F.expr("timestamp_seconds(_start) AS start_time"),
            F.expr(f"timestamp_seconds(_start + {window_spec.length}) AS end_time"),
            *aggregates.final(),
        )
    )
