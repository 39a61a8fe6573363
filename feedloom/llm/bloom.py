"""A fixed-size Bloom filter in native Spark expressions, for pre-filtering before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filter size in 64-bit words, which caps the broadcast size.
FILTER_WORDS = 2**20


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key: str = "key", num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return all rows of ``df`` whose join key is in ``keys_df``, plus some false positives.

    ``key`` is a SQL expression that evaluates to a 64-bit hash on both sides. With up to four keys
    per word, the false positive rate is about 1%. Overfilling the filter only raises that rate.
    """
    return _bloom_join(df, keys_df, key, num_words, "semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, key: str = "key", num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return exactly the rows of ``df`` that ``bloom_semi_join`` filters out."""
    return _bloom_join(df, keys_df, key, num_words, "anti")


def _bloom_join(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int, how: str
) -> DataFrame:
    word = f"pmod(shiftright({key}, 18), {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word} AS word")).agg(
        F.expr(f"bit_or({mask}) AS seen")
    )
    return df.join(
        F.broadcast(bloom_df), F.expr(f"word = {word} AND seen | {mask} = seen"), how
    )
