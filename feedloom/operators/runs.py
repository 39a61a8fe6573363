"""Find runs of consecutive rows in a time series: constant values and threshold episodes.

Rows are ordered by ``ts_col`` and then ``id_col``. Runs are first detected within each slice of a
series. Only a slice's first and last runs can cross a boundary, so only those are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.ordering import ROWS_PER_SLICE, SLICE, assign_slices


def find_constant_runs(
    df: DataFrame,
    key: str,
    ts_col: str,
    id_col: str,
    value_col: str,
    min_timestamps: int = 1,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return maximal runs of one non-null value with at least ``min_timestamps`` distinct times.

    Output columns: key, value, ``first_id``, ``first_at``, ``last_at``, ``times`` and ``rows``.
    """
    sliced_df = assign_slices(
        df.select(key, ts_col, id_col, value_col), key, ts_col, id_col, rows_per_slice
    )
    slice_window = Window.partitionBy(key, SLICE).orderBy(ts_col, id_col)
    flagged_df = sliced_df.withColumns(
        {
            "_begins": ~F.lag(value_col)
            .over(slice_window)
            .eqNullSafe(F.col(value_col)),
            "_previous_at": F.lag(ts_col).over(slice_window),
            "_is_last": F.lead(ts_col).over(slice_window).isNull(),
        }
    )
    partial_runs_df = (
        flagged_df.withColumn("_piece", F.count_if("_begins").over(slice_window))
        .groupBy(key, SLICE, "_piece")
        .agg(
            F.min(value_col).alias(value_col),
            F.expr(f"min(if(_begins, `{id_col}`, null)) AS first_id"),
            F.min(ts_col).alias("first_at"),
            F.max(ts_col).alias("last_at"),
            F.expr(f"count_if(_begins OR `{ts_col}` != _previous_at) AS times"),
            F.expr("count(*) AS rows"),
            F.expr("bool_or(_previous_at IS NULL OR _is_last) AS _at_edge"),
        )
        .filter(f"_at_edge OR times >= {min_timestamps}")
        .withColumn("_meeting", F.expr(f"if(_at_edge, null, {SLICE})"))
    )

    merge_window = Window.partitionBy(key, "_meeting").orderBy(SLICE, "_piece")
    same_value = F.lag(value_col).over(merge_window).eqNullSafe(F.col(value_col))
    flagged_runs_df = partial_runs_df.withColumns(
        {
            "_begins": ~(same_value & (F.col("_piece") == 1)),
            "_previous_at": F.lag("last_at").over(merge_window),
        }
    )
    return (
        flagged_runs_df.withColumn("_run", F.count_if("_begins").over(merge_window))
        .groupBy(key, "_meeting", "_run")
        .agg(
            F.min(value_col).alias(value_col),
            F.expr("min(if(_begins, first_id, null)) AS first_id"),
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr(
                "sum(times) - count_if(NOT _begins AND first_at = _previous_at) AS times"
            ),
            F.expr("sum(rows) AS rows"),
        )
        .filter(f"times >= {min_timestamps}")
        .drop("_meeting", "_run")
    )


def find_threshold_episodes(
    df: DataFrame,
    key: str,
    ts_col: str,
    id_col: str,
    value_col: str,
    open_threshold: float,
    clear_threshold: float,
    weight: str | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return episodes that open at or above ``open_threshold`` and clear below ``clear_threshold``.

    Output columns: key, ``opening_id``, ``opened_at``, ``cleared_at`` (null while open), ``peak``
    and ``rows``. The last two exclude the clearing row. Each row is counted ``weight`` times.
    """
    if not clear_threshold <= open_threshold:
        raise ValueError("the level that clears must not be above the level that opens")
    opens = F.col(value_col) >= open_threshold
    clears = F.col(value_col) < clear_threshold
    row_weight = F.when(~clears, F.col(weight) if weight else F.lit(1))
    columns = [key, ts_col, id_col, value_col, *([weight] if weight else [])]
    segments_df = assign_slices(
        df.select(*columns), key, ts_col, id_col, rows_per_slice
    ).withColumns(
        {
            "opening_id": F.when(opens, F.col(id_col)),
            "opened_at": F.when(opens, F.col(ts_col)),
            "cleared_at": F.when(clears, F.col(ts_col)),
            "peak": F.col(value_col),
            "rows": F.when(opens, row_weight),
            "_all_rows": row_weight,
        }
    )
    partial_df = _merge_segments(segments_df, [key, SLICE], [ts_col, id_col], "_piece")
    merge_key = F.expr(f"if(_piece = 0 OR cleared_at IS NULL, null, {SLICE})")
    episodes_df = _merge_segments(
        partial_df.withColumn("_meeting", merge_key),
        [key, "_meeting"],
        [SLICE, "_piece"],
        "_run",
    )
    return episodes_df.filter("opened_at IS NOT NULL").drop(
        "_meeting", "_run", "_all_rows"
    )


def _merge_segments(
    segments_df: DataFrame, keys: list[str], order_cols: list[str], index_col: str
) -> DataFrame:
    """Merge consecutive segments up to each clearing row. A segment may be a single row.

    ``rows`` counts from the segment's opening row. ``_all_rows`` counts from its first row,
    which is the segment's contribution to an episode that is already open.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_state_sql = "CASE WHEN cleared_at IS NOT NULL THEN false WHEN opened_at IS NOT NULL THEN true END"
    indexed_df = segments_df.withColumns(
        {
            index_col: F.count("cleared_at").over(preceding_window),
            "_was_open": F.expr(f"last({open_state_sql}, true)").over(preceding_window),
        }
    )
    return (
        indexed_df.filter("_was_open IS NOT false OR opened_at IS NOT NULL")
        .groupBy(*keys, index_col)
        .agg(
            F.expr("min(if(_was_open, null, opening_id)) AS opening_id"),
            F.expr("min(opened_at) AS opened_at"),
            F.expr("max(cleared_at) AS cleared_at"),
            F.expr("max(peak) AS peak"),
            F.expr("sum(if(_was_open, _all_rows, rows)) AS rows"),
            F.expr("sum(_all_rows) AS _all_rows"),
        )
    )
