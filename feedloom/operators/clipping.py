"""Iterative sigma clipping per key: drop outliers and recompute statistics until none remain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.workspace import ScratchTables, materialize

# Scale factor that keeps sums of squares from overflowing. Division by a power of 2 is exact.
_SCALE_EXPR = "if(greatest(abs(low), abs(high)) > 1e140, pow(2, 600), 1)"

# Sums are computed about a centre. If it is so far from the mean that spread / squares falls below
# this ratio, rounding error is significant and the same values are re-aggregated about their mean.
_MIN_SPREAD_RATIO = 1e-6


def sigma_clip(
    df: DataFrame,
    key_col: str,
    value_col: str,
    num_sigmas: float = 3.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the ``mean`` and sample standard ``deviation`` of each key's retained finite values.

    Each pass drops values farther from the mean than ``num_sigmas`` standard deviations plus
    ``tolerance``. ``kept`` and ``discarded`` count values; ``passes`` counts the passes that
    dropped at least one.

    Rows are pre-aggregated to a count per distinct value. The retained values always form an
    interval, so each pass is one aggregation over the unconverged keys and stores one row per key.
    """
    if num_sigmas < 1:
        raise ValueError("clipping at less than one deviation can discard every value")
    # Wrap the key in a struct to make the join null-safe.
    counts = df.groupBy(
        F.struct(key_col).alias("key"), F.col(value_col).alias("level")
    ).count()
    with ScratchTables() as scratch:
        value_counts = scratch.store(counts, "levels")
        initial_cols = (
            "0D AS mean",
            "1D AS unit",
            "0 AS passes",
            "bigint(null) AS total",
        )
        state = scratch.store(
            _run_clipping_pass(
                value_counts.selectExpr("*", *initial_cols), num_sigmas, tolerance
            ),
            "bounds",
        )
        while not (active := state.filter("NOT done")).isEmpty():
            inliers = value_counts.join(active, "key").filter(
                "level BETWEEN low AND high"
            )
            updated = _run_clipping_pass(inliers, num_sigmas, tolerance).union(
                state.filter("done")
            )
            state = scratch.store(updated, "bounds")
            scratch.keep_only(value_counts, state)
        output_cols = (
            "key.*",
            "mean",
            "deviation",
            "kept",
            "total - kept AS discarded",
            "passes",
        )
        return materialize(state.selectExpr(*output_cols), "baselines")


def _run_clipping_pass(
    inliers: DataFrame, num_sigmas: float, tolerance: float
) -> DataFrame:
    """Recompute each key's statistics, centred on its previous mean, and tighten its bounds."""
    sums = (
        inliers.withColumn("offset", F.expr("level / unit - mean / unit"))
        .groupBy("key", F.col("mean").alias("centre"), "unit", "passes", "total")
        .agg(
            F.expr("min(level) AS low"),
            F.expr("max(level) AS high"),
            F.expr("sum(count) AS kept"),
            F.expr("sum(count * offset) / sum(count) AS shift"),
            F.expr("sum(count * offset * offset) AS squares"),
        )
    )
    stats = sums.selectExpr(
        "*",
        "least(greatest((centre / unit + shift) * unit, low), high) AS mean",
        "if(low = high, 0, greatest(squares - kept * shift * shift, 0)) AS spread",
        f"low = high OR unit = {_SCALE_EXPR} AND spread >= {_MIN_SPREAD_RATIO} * squares AS is_exact",
        "sqrt(try_divide(spread, kept - 1)) AS in_units",
        f"nvl({num_sigmas!r}D * in_units, 0) + {tolerance!r}D / unit AS reach",
        "if(is_exact, greatest(low, (mean / unit - reach) * unit), low) AS new_low",
        "if(is_exact, least(high, (mean / unit + reach) * unit), high) AS new_high",
        "low < high AND (new_low > low OR new_high < high) AS discards",
    )
    next_state = stats.selectExpr(
        "key",
        "new_low AS low",
        "new_high AS high",
        "mean",
        "in_units * unit AS deviation",
        "kept",
        "nvl(total, kept) AS total",
        "passes + int(discards) AS passes",
        "is_exact AND NOT discards AS done",
    )
    return next_state.withColumn("unit", F.expr(_SCALE_EXPR))
