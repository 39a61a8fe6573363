"""Exact set-similarity search for missing edges between known components, using prefix filtering.

Set members are ordered by ascending global frequency. Two similar sets must share a prefix member,
and its position bounds their overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Parity bitmaps then give a lower bound on their symmetric difference. Neither
filter produces false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.workspace import ScratchTables

BITMAP_WORDS = 32

# Tolerance for floating-point rounding in the bounds.
EPSILON = 1e-6


def find_cross_component_pairs(
    sets: DataFrame, threshold: float, scratch: ScratchTables
) -> DataFrame:
    """Return cross-component key pairs (``a``, ``b``) that may meet the Jaccard ``threshold``.

    ``sets`` has ``key``, ``component`` and ``members``, an array of distinct hashes. For each
    member, only sets outside its most frequent component probe for matches, so a single large
    component generates no pairs.
    """
    prefixes = scratch.store(_build_prefixes(sets, threshold, scratch), "prefixes")
    postings = prefixes.selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (place, member)"
    )
    max_match_size = F.expr(
        f"(size - place) * {1 + 1 / threshold}D - size + {EPSILON}D"
    )
    postings = postings.withColumn("largest_partner", max_match_size).drop("place")
    shared_members = (
        postings.groupBy("member", "component")
        .agg(F.count("*").alias("sets"), F.min("size").alias("smallest"))
        .groupBy("member")
        .agg(
            F.max(F.struct("sets", "component")).component.alias("main"),
            F.min("smallest").alias("smallest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    candidates = postings.join(scratch.store(shared_members, "members"), "member")
    candidates = scratch.store(
        candidates.filter("largest_partner >= smallest"), "postings"
    )

    hamming_sql = " + ".join(
        f"bit_count(x.bitmap[{i}] ^ y.bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return (
        candidates.filter("component != main")
        .alias("x")
        .join(candidates.alias("y"), "member")
        .filter("y.component = y.main OR x.component < y.component")
        .filter("x.size <= y.largest_partner AND y.size <= x.largest_partner")
        .filter(f"{hamming_sql} <= (x.size + y.size) * {max_diff_ratio}D + {EPSILON}D")
        .selectExpr("x.key AS a", "y.key AS b")
    )


def _build_prefixes(
    sets: DataFrame, threshold: float, scratch: ScratchTables
) -> DataFrame:
    """Compute each set's ``size``, ``bitmap`` and ``prefix``.

    The prefix holds the set's rarest members; any similar set must contain at least one of them.
    """
    members = sets.select("key", "component", F.explode("members").alias("member"))
    counts = scratch.store(members.groupBy("member").count(), "members")
    word = f"pmod(shiftright(member, 6), {BITMAP_WORDS})"
    bit = "shiftleft(1L, int(member & 63))"
    parities = (
        F.expr(f"bit_xor(if({word} = {i}, {bit}, 0))") for i in range(BITMAP_WORDS)
    )
    sorted_sets = (
        members.join(counts, "member")
        # Each task has few members per set, so partial aggregation would only inflate the shuffle.
        .repartition("key")
        .groupBy("key", "component")
        .agg(
            F.count("*").alias("size"),
            F.array(*parities).alias("bitmap"),
            F.sort_array(F.collect_list(F.struct("count", "member"))).member.alias(
                "prefix"
            ),
        )
    )
    prefix_length = F.expr(f"int(size - ceil(size * {threshold}D - {EPSILON}D) + 1)")
    return sorted_sets.withColumn("prefix", F.slice("prefix", 1, prefix_length))
