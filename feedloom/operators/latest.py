"""The newest row of every key, as an aggregate: tasks reduce their rows before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """One row per key with the ``values`` of its row that is greatest by ``order``.

    That row wins whole, nulls included; rows that tie must be copies. Null is a key like any
    other. ``also`` are further aggregates over all the key's rows. Works on streams too.
    """
    groups = rows.groupBy(*keys)
    if len(order) == 1:
        # Without structs in its buffer, the aggregation can hash its rows instead of sorting them.
        return groups.agg(
            *(F.max_by(name, *order).alias(name) for name in values), *also
        )
    winners = groups.agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_newest"), *also
    )
    return winners.select(
        *("_newest.*" if name == "_newest" else name for name in winners.columns)
    )
