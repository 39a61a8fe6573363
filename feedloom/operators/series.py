"""Window functions over long time series without putting a whole series into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.functions.times import DAY

BLOCK = "_block"
OWNED = "_owned"

# Longer blocks need less padding, but put more of one series into one task.
_PERIODS_PER_BLOCK = 2


def split_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    before: int = 0,
    after: int = 0,
    span: int = DAY,
) -> tuple[DataFrame, list[str]]:
    """Split each series into blocks of ``span`` seconds, padded with copies of neighbouring rows.

    Returns the padded rows and the window partition columns. A row's own block, where ``OWNED`` is
    true, contains all rows up to ``before`` seconds earlier and ``after`` seconds later.
    With at most one row per second, a block has no more than ``before + span + after`` rows.
    """
    blocks_sql = f"sequence(floor((`{ts_col}` - {after}) / {span}), floor((`{ts_col}` + {before}) / {span}))"
    padded_df = df.selectExpr("*", f"explode({blocks_sql}) AS {BLOCK}")
    return padded_df.selectExpr(
        "*", f"{BLOCK} = floor(`{ts_col}` / {span}) AS {OWNED}"
    ), [*keys, BLOCK]


def repartition_blocks(
    padded_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition blocks that may have about two rows per second without increasing task size.

    Uses twice the session's shuffle partitions. The explicit count prevents AQE coalescing, which
    relies on compressed size and so misses both duplicated rows and rows a task generates later.
    """
    conf = padded_df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    return padded_df.repartition(2 * num_partitions, *partition_cols)


def with_trailing_moments(
    df: DataFrame, keys: Sequence[str], ts_col: str, reach: int
) -> DataFrame:
    """Add ``history_count``, ``history_mean`` and ``history_deviation`` over a trailing window.

    Each input row aggregates values from one second of a series as ``count``, ``mean`` and
    ``squares`` (sum of squared deviations from that mean). Its trailing window covers the 1 to
    ``reach`` seconds before it. Several rows may share a second.

    A sliding frame would be re-aggregated for every row, and subtracting running sums would let
    one outlier corrupt all later results. Instead, time is split into periods of ``reach`` seconds,
    so each window is a suffix of one period plus a prefix of the next, both simple running sums.
    """
    span = reach * _PERIODS_PER_BLOCK
    padded_df, partition_cols = split_into_blocks(
        df, keys, ts_col, before=reach, span=span
    )
    # Keep each row in its own period and add a copy (_guest) at the same offset in the next one.
    expanded_df = (
        repartition_blocks(padded_df, partition_cols)
        .selectExpr("*", "explode(array(false, true)) AS _guest")
        .withColumn(ts_col, F.expr(f"`{ts_col}` + if(_guest, {reach}, 0)"))
        .filter(f"floor(`{ts_col}` / {span}) = {BLOCK}")
        .withColumn("_period", F.expr(f"floor(`{ts_col}` / {reach})"))
    )
    period_window = Window.partitionBy(*partition_cols, "_period")
    asc_window = period_window.orderBy(ts_col)
    desc_window = period_window.orderBy(F.desc(ts_col))
    # Centre each partial sum on one of its own values for numerical stability.
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expanded_df = expanded_df.withColumns(
        {
            "_newer_origin": F.expr("first(if(_guest, null, mean), true)").over(
                full_window
            ),
            "_older_origin": F.expr("last(if(_guest, mean, null), true)").over(
                full_window
            ),
        }
    )
    prefix_window = asc_window.rangeBetween(Window.unboundedPreceding, -1)
    suffix_window = desc_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expanded_df = _with_running_moments(
        expanded_df, "_newer", "NOT _guest", prefix_window
    )
    expanded_df = _with_running_moments(expanded_df, "_older", "_guest", suffix_window)

    moments_df = expanded_df.filter("NOT _guest").withColumns(
        {
            "history_count": F.expr("nvl(_newer_count, 0) + nvl(_older_count, 0)"),
            "_step": F.expr("_older_mean - _newer_mean"),
            "_older_share": F.expr("_older_count / (_newer_count + _older_count)"),
        }
    )
    cross_term = "_step * _step * _newer_count * _older_share"
    sum_sq = f"greatest(nvl(_newer_squares, 0) + nvl(_older_squares, 0) + nvl({cross_term}, 0), 0)"
    return moments_df.selectExpr(
        *df.columns,
        "history_count",
        "coalesce(_newer_mean + _step * _older_share, _newer_mean, _older_mean) AS history_mean",
        f"if(history_count > 1, sqrt({sum_sq} / (history_count - 1)), null) AS history_deviation",
    )


def _with_running_moments(
    df: DataFrame, col_prefix: str, condition: str, window: WindowSpec
) -> DataFrame:
    """Add prefixed running count, mean and sum of squares for rows matching ``condition``."""
    offset = f"(mean - {col_prefix}_origin)"
    terms = {
        f"{col_prefix}_count": "count",
        "_sum": f"count * {offset}",
        "_sum_of_squares": f"squares + count * {offset} * {offset}",
    }
    sums = {
        name: F.expr(f"sum(if({condition}, {term}, null))").over(window)
        for name, term in terms.items()
    }
    return df.withColumns(sums).selectExpr(
        f"* EXCEPT ({col_prefix}_origin, _sum, _sum_of_squares)",
        f"{col_prefix}_origin + _sum / {col_prefix}_count AS {col_prefix}_mean",
        f"_sum_of_squares - _sum * _sum / {col_prefix}_count AS {col_prefix}_squares",
    )
