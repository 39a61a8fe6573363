"""Exponential smoothing with a clipped step. Clipping makes it a recurrence that no window
function or closed form can express, so this is one of the few steps that run in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def smooth(
    df: DataFrame,
    key: str,
    ts_col: str,
    value_col: str,
    alpha: float,
    max_delta: float,
    max_gap: int,
) -> DataFrame:
    """Add ``smoothed``, which moves towards each value by ``alpha`` times the clipped difference.

    Smoothing resets at a key's first period and after gaps longer than ``max_gap``. ``df`` must
    be aggregated to one row per key and period, so hot keys don't cause skew. Series are split at
    each reset and the segments distributed across tasks. Each task vectorizes the update over all
    segments in a batch and carries only the last smoothed value to the next batch.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_level = 0.0
        for batch in batches:
            levels = np.append(last_level, batch[value_col].to_numpy())
            has_next = np.append(
                batch[ts_col].to_numpy() != batch["_since"].to_numpy(), False
            )
            cursors = np.append(0, np.flatnonzero(~has_next[:-1]) + 1)
            while len(cursors := cursors[has_next[cursors]]):
                delta = np.clip(
                    levels[cursors + 1] - levels[cursors], -max_delta, max_delta
                )
                levels[cursors + 1] = levels[cursors] + alpha * delta
                cursors += 1
            last_level = levels[-1]
            yield batch.drop_columns("_since").append_column(
                "smoothed", pa.array(levels[1:])
            )

    key_window = Window.partitionBy(key).orderBy(ts_col)
    within_max_gap = F.col(ts_col) - F.lag(ts_col).over(key_window) <= max_gap
    segments_df = df.withColumn(
        "_since", F.when(within_max_gap, None).otherwise(F.col(ts_col))
    )
    segments_df = segments_df.withColumn("_since", F.max("_since").over(key_window))
    schema = StructType(list(df.schema)).add("smoothed", "double")
    sorted_df = segments_df.repartition(key, "_since").sortWithinPartitions(key, ts_col)
    return sorted_df.mapInArrow(smooth_batches, schema)
