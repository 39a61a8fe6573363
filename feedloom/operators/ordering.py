"""Skew-tolerant operations that depend on the order of all rows within a key.

A window partitioned by the key alone would sort a hot key in one task. Instead, rows are split
into consecutive slices of bounded size. Each slice is processed independently, and only a
per-slice summary is carried over to the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.times import HOUR
from feedloom.operators.joins import find_hot_keys
from feedloom.workspace import materialize

SLICE = "_slice"
ROWS_PER_SLICE = 500_000


def assign_slices(
    df: DataFrame,
    key_col: str,
    time_col: str,
    row_id: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``SLICE``, non-decreasing within a key ordered by ``time_col`` (seconds), then ``row_id``.

    Each key gets one slice per hour. An hour with more than ``rows_per_slice`` rows is split into
    as many slices as needed, even within a single second. Only the hourly aggregates are shuffled,
    not the rows.
    """
    # Wrap the key in a struct to make the join null-safe.
    hourly = df.withColumn(
        "_hour", F.struct(key_col, F.floor(F.col(time_col) / HOUR).alias("number"))
    )
    hourly_stats = hourly.groupBy("_hour").agg(
        F.expr("count(*) AS count"),
        F.struct(
            F.min(time_col).alias("at"), F.min(row_id).cast("double").alias("id")
        ).alias("_low"),
        F.struct(
            F.max(time_col).alias("at"), F.max(row_id).cast("double").alias("id")
        ).alias("_high"),
    )
    id_fraction = f"(`{row_id}` - _low.id) / (_high.id - _low.id + 1)"
    bucket = f"floor(_parts * (`{time_col}` - _low.at + {id_fraction}) / (_high.at - _low.at + 1))"
    slice_id = F.expr(f"shiftleft(_hour.number, 32) + nvl({bucket}, 0)")
    hot_keys = find_hot_keys(hourly_stats, ["_hour"], rows_per_slice)
    return hourly.join(hot_keys, "_hour", "left").select(
        *df.columns, slice_id.alias(SLICE)
    )


def number_rows(
    df: DataFrame, order: Sequence[str], numberings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Assign consecutive zero-based row numbers by ``order``, which must not have ties.

    ``numberings`` maps each new column to its partition columns, which must be a prefix of
    ``order``. An empty prefix numbers the whole table. All numberings share a single sort.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return number_sliced_rows(
        sorted_df.withColumn(SLICE, F.spark_partition_id()), numberings
    )


def number_sliced_rows(
    df: DataFrame, numberings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Number pre-sorted rows; each (key, ``SLICE``) group must be contiguous in one partition."""
    indexed = materialize(
        df.withColumn("_place", F.monotonically_increasing_id()), "sorted"
    )
    numbered = indexed
    for name, keys in numberings.items():
        join_key = F.struct(*keys, SLICE).alias("_run")
        slices = indexed.groupBy(*keys, SLICE).agg(
            F.expr("min(_place) AS first"), F.expr("count(*) AS size")
        )
        running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy(SLICE))
        offsets = slices.select(
            join_key, (running_count - F.expr("size + first")).alias("_shift")
        )
        # Materialize the offsets so Spark knows their size and can decide whether to broadcast.
        numbered = (
            numbered.select("*", join_key)
            .join(materialize(offsets, "shifts"), "_run", "left")
            .withColumn(name, F.expr("_place + _shift"))
            .drop("_run", "_shift")
        )
    return numbered.drop(SLICE, "_place")
