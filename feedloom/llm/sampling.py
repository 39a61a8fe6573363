"""Bounded, deterministic sampling for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_key(df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return all rows for the ``max_keys`` keys with the smallest hashes.

    The result is independent of partitioning. Only the keys are ranked, and at most ``max_keys``
    of them are broadcast.
    """
    sampled_keys = (
        df.select(key).dropna().distinct().orderBy(F.xxhash64(key), key).limit(max_keys)
    )
    return df.join(F.broadcast(sampled_keys), key, "left_semi")
