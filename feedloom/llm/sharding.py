"""Sharding with jump consistent hashing, implemented in native Spark expressions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). Each key seeds an
increasing pseudorandom sequence of shard ids and is assigned the last one in range. No hash ring or
lookup table is needed. Adding a shard moves 1 / (n + 1) of the keys to it and no other keys move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import quoted_col, row_digest, row_struct
from feedloom.operators.ordering import number_rows

# Multiplier of the paper's linear congruential generator (LCG), which works modulo 2^64.
MULTIPLIER = 2862933555777941757
LOW_32_MASK = 2**32 - 1

# A key needs about ln(shards) jumps. With 2^31 shards, fewer than 1e-30 of keys reach this limit.
MAX_JUMPS = 96


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit ``seed`` to a zero-based shard id using jump consistent hashing."""
    if not 1 <= num_shards < 2**31:
        raise ValueError(f"shards must be from 1 to 2^31 - 1, not {num_shards}")

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "ahead": next_shard}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(acc: Column, _: Column) -> Column:
        high, low = _next_random(acc.high, acc.low)
        next_shard = F.floor(
            (acc.ahead + 1) * (F.lit(2.0**31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            acc.ahead < num_shards, make_state(high, low, acc.ahead, next_shard)
        ).otherwise(acc)

    initial = make_state(
        F.shiftrightunsigned(seed, 32), seed.bitwiseAND(LOW_32_MASK), F.lit(0), F.lit(0)
    )
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, MAX_JUMPS)))
    return F.aggregate(jumps, initial, jump, lambda acc: acc.shard.cast("int"))


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the key's shard. Keys are hashed as strings, so widening an id type moves no rows."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    The shard depends only on the key and the shard count; null is treated as a regular key. Slots
    are ordered by key, then row digest, so reruns are deterministic. Duplicates each get a slot.
    Numbering uses a range-partitioned sort, so even a single shard or key can span many tasks.
    Empty input gives empty output, and other columns pass through unchanged.
    """
    keyed_df = df.select(
        row_struct(df, without=("shard", "slot")).alias("row"),
        shard_for_key(quoted_col(key_column), num_shards).alias("shard"),
        quoted_col(key_column).alias("key"),
        row_digest(df).alias("digest"),
    )
    # Sort within partitions so that a recomputed task assigns the same ids to duplicate rows.
    keyed_df = keyed_df.sortWithinPartitions("digest").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered_df = number_rows(
        keyed_df, ["shard", "key", "digest", "copy"], {"slot": ["shard"]}
    )
    return numbered_df.select("row.*", "shard", "slot")


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``."""
    key = quoted_col(key_column)
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG one step using 32-bit halves, since Spark may not wrap on overflow."""
    # Treat the multiplier's low half as signed so that no product overflows a long.
    high_factor = (MULTIPLIER + 2**31) >> 32
    low_factor = MULTIPLIER - (high_factor << 32)
    product = low * low_factor + 1
    cross_terms = (high * low_factor).bitwiseAND(LOW_32_MASK) + (
        low * high_factor
    ).bitwiseAND(LOW_32_MASK)
    return (cross_terms + F.shiftright(product, 32)).bitwiseAND(
        LOW_32_MASK
    ), product.bitwiseAND(LOW_32_MASK)
