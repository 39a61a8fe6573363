"""Evaluate an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, but prevent re-evaluation downstream.

    Predicate pushdown inlines a derived column's expression at every reference in a filter, which
    for a decoded payload means parsing it repeatedly. Filters on a generator's output can't be
    pushed below the generator; filters on the other columns are still pushed down.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    # Subexpression elimination applies to a projection, but not to a generator's argument.
    projected_df = rows.select("*", values.alias("_computed")).drop(*columns)
    return projected_df.selectExpr("* EXCEPT (_computed)", "inline(array(_computed))")
