"""Skew-tolerant joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.series import OWNED, split_into_blocks
from feedloom.workspace import materialize

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 200_000

# Caps the broadcast size. Any key beyond the cap holds under 1 / MAX_HOT_KEYS of the rows anyway.
MAX_HOT_KEYS = 100_000


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is within ``max_rows``.

    Larger tables get no hint and use a shuffle join, where adaptive query execution handles skew.
    """
    materialized = materialize(lookup, "lookup")
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], rows_per_split: int
) -> DataFrame:
    """Return keys whose ``count`` requires several splits (``_parts``), with a broadcast hint."""
    hot_keys = key_counts.filter(F.col("count") > rows_per_split).orderBy(
        F.desc("count"), *keys
    )
    num_splits = F.ceil(F.col("count") / rows_per_split)
    return F.broadcast(
        hot_keys.limit(MAX_HOT_KEYS).withColumn("_parts", num_splits).drop("count")
    )


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    row_id: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left join ``df`` to ``lookup``, salting hot keys to spread their rows across tasks.

    ``key_counts`` holds the row ``count`` per key. Only the lookup rows of hot keys are replicated.
    The salt is a hash of ``row_id`` rather than random, so recomputed tasks are deterministic.
    """
    hot_keys = find_hot_keys(key_counts.select(*keys, "count"), keys, rows_per_salt)

    def add_salt(side: DataFrame, salt: str) -> DataFrame:
        return (
            side.join(hot_keys, list(keys), "left")
            .withColumn("_salt", F.expr(salt))
            .drop("_parts")
        )

    salted_df = add_salt(df, f"pmod(hash(`{row_id}`), nvl(_parts, 1))")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, nvl(_parts, 1) - 1))")
    return salted_df.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key_col: str,
    time_col: str,
    row_id: str,
    tolerance: int | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    reuse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left join each row to the latest ``history`` row for its key at or before its time.

    ``time_col`` is in seconds or days in both tables, and ``history`` has at most one row per key
    and time. If ``tolerance`` is set, history older than that is ignored. The search runs over a
    key's distinct times instead of its rows, so its cost is bounded by the time range even for hot
    keys. Those times are read twice, so they are materialized unless ``reuse`` persists them.
    """
    value_cols = [name for name in history.columns if name not in (key_col, time_col)]
    time_counts = df.groupBy(key_col, time_col).count()
    time_counts = reuse(time_counts) if reuse else materialize(time_counts, "times")
    candidates = history.select(
        key_col, time_col, F.struct(time_col, *value_cols).alias("_known")
    )
    timeline = candidates.unionByName(time_counts, allowMissingColumns=True)

    if tolerance is None:
        partition_cols = [key_col]
        is_match = F.isnotnull("_match")
    else:
        timeline, partition_cols = split_into_blocks(
            timeline, [key_col], time_col, before=tolerance
        )
        is_match = F.col(OWNED) & (
            F.col(time_col) - F.col("_match")[time_col] <= tolerance
        )
    latest = F.last("_known", ignorenulls=True).over(
        Window.partitionBy(*partition_cols).orderBy(time_col)
    )
    matches = (
        timeline.withColumn("_match", latest)
        .filter(F.isnotnull("count") & is_match)
        .select(key_col, time_col, *(f"_match.{name}" for name in value_cols))
    )
    return salted_left_join(
        df, matches, [key_col, time_col], time_counts, row_id, rows_per_salt
    )
