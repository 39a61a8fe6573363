"""Exact search for strongly correlated time series with missing values.

Correlation is computed over the days two series have in common. Those days differ for each pair,
so hashing individual series cannot rule a pair out. Instead, series with a similar date range and
signature are sorted into blocks, and two blocks are compared only if a proven bound allows a link
between them. Each task screens one block pair (a tile) with a matrix product and returns only link
counts and a spanning forest. If the series have no structure, the bound prunes nothing and the
computation remains quadratic.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.components import connected_components
from feedloom.workspace import ScratchTables, materialize

SERIES_PER_BLOCK = 16_384

# Each signature bit records whether a series is above its mean on a random half of the days.
_SIGNATURE_BITS = 12

# Batch sizes for screening (series) and verification (matrix cells); both bound a task's memory.
_SCREEN_ROWS = 256
_VERIFY_CELLS = 100_000

# Verifying one pair costs about as much as screening fifty on their common days.
_MAX_SHARE_TO_VERIFY = 0.02

# Screening runs in single precision; this covers its worst-case rounding error per calendar day.
_ERROR_PER_DAY = 8 * float(np.finfo(np.float32).eps)

# Serialize this module with the task closure so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LinkRule:
    """Thresholds for linking series: ``min_correlation`` over ``min_common`` or more common days."""

    min_correlation: float
    min_common: int

    def __post_init__(self) -> None:
        if not (0 < self.min_correlation <= 1 and self.min_common >= 2):
            raise ValueError(
                "links need a correlation in (0, 1] and at least two common days"
            )


def find_correlated_groups(
    df: DataFrame,
    key_col: str,
    day_col: str,
    value_col: str,
    rule: LinkRule,
    series_per_block: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Return each linked series with its ``link_count`` and ``root``, its group's smallest key.

    ``df`` has one value per string ``key_col`` and integer ``day_col``, so a series' length is
    bounded by the number of days. Groups are the connected components of the link graph.
    """
    blocks = assign_similarity_blocks(
        df, key_col, day_col, value_col, rule, series_per_block
    )
    tiles = _partition_by_tile(blocks, find_candidate_block_pairs(blocks, rule))
    tile_results = tiles.groupBy("tile").applyInArrow(
        lambda tile: _search_tile(tile, rule),
        "node string, links bigint, anchor string",
    )
    links = materialize(tile_results, "links")

    roots = connected_components(links.selectExpr("node AS a", "anchor AS b"))
    return (
        links.groupBy("node")
        .agg(F.sum("links").alias("link_count"))
        .join(roots, "node", "left")
        .select(
            F.col("node").alias(key_col),
            "link_count",
            F.coalesce("root", "node").alias("root"),
        )
    )


def assign_similarity_blocks(
    df: DataFrame,
    key_col: str,
    day_col: str,
    value_col: str,
    rule: LinkRule,
    series_per_block: int,
) -> DataFrame:
    """Return each linkable series as ``node``, ``day`` and ``value`` arrays, and its ``block``.

    Blocks are as large as allowed to limit replication, but numerous enough to use all cores.
    """
    masks = (f"getbit(xxhash64(day), {bit})" for bit in range(_SIGNATURE_BITS))
    signature_bits = (
        f"sum(value * {mask}) > avg(value) * sum({mask})" for mask in masks
    )
    grouped = (
        df.select(key_col, day_col, value_col)
        .toDF("node", "day", "value")
        .groupBy("node")
        .agg(
            F.expr("collect_list(struct(day, value)) AS points"),
            F.expr(f"(min(day) + max(day)) DIV {2 * rule.min_common} AS era"),
            F.expr(f"array({', '.join(signature_bits)}) AS shape"),
        )
    )
    can_link = f"size(day) >= {rule.min_common} AND array_min(value) < array_max(value)"
    series = grouped.select(
        "node", "era", "shape", "points.day", "points.value"
    ).filter(can_link)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    with ScratchTables() as scratch:
        series = scratch.store(series, "series")
        num_blocks = max(
            math.ceil(series.count() / series_per_block), math.isqrt(2 * num_cores)
        )
        partitioned = series.repartitionByRange(num_blocks, "era", "shape", "node")
        blocks = partitioned.selectExpr(
            "node", "day", "value", "spark_partition_id() AS block"
        )
        return materialize(blocks, "blocks")


def find_candidate_block_pairs(
    blocks: DataFrame, rule: LinkRule
) -> list[tuple[int, int]]:
    """Return the block pairs that have enough common days and whose value ranges allow a link.

    Only one row per block and day is collected to the driver. Uses the bound from
    ``_bounding_factors``, with each term maximized over the two blocks.
    """
    schema = "block int, day bigint, low double, high double, has_gap boolean, longest bigint"
    summary = blocks.groupBy("block").applyInArrow(_summarize_block, schema).toArrow()
    block_ids, row_idx = np.unique(summary["block"].to_numpy(), return_inverse=True)
    calendar, col_idx = np.unique(summary["day"].to_numpy(), return_inverse=True)

    def pivot_summary(name: str, fill_value: float) -> np.ndarray:
        matrix = np.full((len(block_ids), len(calendar)), fill_value)
        matrix[row_idx, col_idx] = summary[name].to_numpy()
        return matrix

    low, high, longest = (
        pivot_summary(name, 0.0) for name in ("low", "high", "longest")
    )
    gaps = pivot_summary("has_gap", 1.0)
    present = longest > 0
    margin = np.maximum(low**2, high**2) * _missing_days_factor(
        longest - rule.min_common, rule
    )
    pairs = []
    for i, block_id in enumerate(block_ids.tolist()):
        products = np.max(
            [x[i] * y[i:] for x in (low, high) for y in (low, high)], axis=0
        )
        upper_bound = products.sum(axis=1) + gaps[i:] @ margin[i] + margin[i:] @ gaps[i]
        has_min_overlap = (present[i] & present[i:]).sum(axis=1) >= rule.min_common
        is_candidate = has_min_overlap & (
            upper_bound >= rule.min_correlation - _ERROR_PER_DAY
        )
        pairs += [
            (block_id, other_id) for other_id in block_ids[i:][is_candidate].tolist()
        ]
    return pairs


def _summarize_block(block: pa.Table) -> pa.Table:
    values, present = _as_matrix(block)
    normalized = _normalize_rows(values, present)
    num_days = present.shape[1]
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], num_days),
            "day": np.unique(block["day"].combine_chunks().flatten()).astype(np.int64),
            "low": normalized.min(axis=0),
            "high": normalized.max(axis=0),
            "has_gap": ~present.all(axis=0),
            "longest": np.full(num_days, present.sum(axis=1).max()),
        }
    )


def _partition_by_tile(blocks: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """Replicate each series to every tile that includes its block, with one partition per tile."""
    sides = [
        (*side, tile) for tile, pair in enumerate(pairs) for side in {pair, pair[::-1]}
    ]
    columns = np.array(sides, dtype=np.int32).reshape(-1, 3).T
    tile_map = blocks.sparkSession.createDataFrame(
        pa.table([*columns], ["block", "other", "tile"])
    )
    # Arrays are far cheaper to copy after a shuffle than directly from a scan.
    replicated = blocks.repartition("node").join(tile_map, "block")
    return replicated.repartitionById(max(len(pairs), 1), "tile")


def _search_tile(tile: pa.Table, rule: LinkRule) -> pa.Table:
    """Return each linked series' link count and component root (``anchor``) within this tile."""
    tile = tile.sort_by("node")
    block = tile["block"].to_numpy()
    other = tile["other"].to_numpy()
    left = np.flatnonzero(block <= other)
    right = np.flatnonzero(block >= other)
    values, present = _as_matrix(tile)
    normalized = _normalize_rows(values, present)
    powers = np.stack([present, normalized, normalized * normalized]).astype(np.float32)
    left_factors, right_factors = _bounding_factors(powers, rule)
    right_factors = right_factors[right].T
    right_powers = powers[:, right]
    threshold = rule.min_correlation - _ERROR_PER_DAY * values.shape[1]

    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(left), _SCREEN_ROWS):
        batch = left[start : start + _SCREEN_ROWS]
        candidates = left_factors[batch] @ right_factors >= threshold
        if np.count_nonzero(candidates) > _MAX_SHARE_TO_VERIFY * candidates.size:
            candidates = _screen_on_common_days(powers[:, batch], right_powers, rule)
        if block[0] == other[0]:
            candidates &= batch[:, None] < right
        row_idx, col_idx = np.nonzero(candidates)
        a, b = _verify_pairs(values, present, batch[row_idx], right[col_idx], rule)
        degrees += np.bincount(np.concatenate([a, b]), minlength=len(tile))
        roots = _merge_groups(roots, a, b)

    linked = np.flatnonzero(degrees)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(linked),
            "links": degrees[linked],
            "anchor": nodes.take(roots[linked]),
        }
    )


def _as_matrix(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a series-by-day matrix of values, with 0 for missing days, and its presence mask."""
    days = tile["day"].combine_chunks()
    points = tile["value"].combine_chunks()
    calendar, col_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(tile)), days.value_lengths().to_numpy())
    values = np.zeros((len(tile), len(calendar)))
    present = np.zeros(values.shape, bool)
    values[row_idx, col_idx], present[row_idx, col_idx] = (
        points.flatten().to_numpy(),
        True,
    )
    return values, present


def _normalize_rows(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Centre each row's non-missing values and scale them to unit norm; constant rows become 0."""
    low = np.where(present, values, np.inf).min(axis=1, keepdims=True)
    high = np.where(present, values, -np.inf).max(axis=1, keepdims=True)
    scaled = np.where(present, values - low, 0) / np.where(high > low, high - low, 1)
    means = scaled.sum(axis=1, keepdims=True) / np.maximum(
        present.sum(axis=1, keepdims=True), 1
    )
    centred = (scaled - means) * present
    return centred / np.where(
        high > low, np.linalg.norm(centred, axis=1, keepdims=True), 1
    )


def _bounding_factors(
    powers: np.ndarray, rule: LinkRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return a left and a right vector per series for screening pairs by dot product.

    For any linked pair the product is at least ``min_correlation``; without gaps it equals the
    correlation. Dropping the days that the other series is missing lowers a normalized row's
    variance and shifts its mean, but by at most a multiple of its squared values on those days.
    That margin is added for each side.
    """
    present, normalized, squares = powers
    gaps = 1 - present
    margin = gaps * _missing_days_factor(gaps.sum(axis=1, keepdims=True), rule)
    return np.hstack([normalized, squares, margin]), np.hstack(
        [normalized, margin, squares]
    )


def _missing_days_factor(num_dropped_days: np.ndarray, rule: LinkRule) -> np.ndarray:
    """Bound the gain from dropping days, as a multiple of a series' squared values on them."""
    mean_shift = num_dropped_days / rule.min_common
    return rule.min_correlation * (1 + mean_shift) + mean_shift / 2


def _screen_on_common_days(
    left: np.ndarray, right: np.ndarray, rule: LinkRule
) -> np.ndarray:
    """Return a mask of candidate pairs from sums over common days, for series with long gaps."""
    error = _ERROR_PER_DAY * left.shape[2]
    overlap = left[0] @ right[0].T
    left_sums = left[1] @ right[0].T
    right_sums = left[0] @ right[1].T
    inv_overlap = 1 / np.maximum(overlap, 1)
    co_moment = left[1] @ right[1].T - left_sums * right_sums * inv_overlap + error
    left_m2 = np.maximum(
        left[2] @ right[0].T - left_sums * left_sums * inv_overlap - error, 0
    )
    right_m2 = np.maximum(
        left[0] @ right[2].T - right_sums * right_sums * inv_overlap - error, 0
    )
    meets_threshold = co_moment >= rule.min_correlation * np.sqrt(left_m2 * right_m2)
    return meets_threshold & (overlap >= rule.min_common)


def _verify_pairs(
    values: np.ndarray,
    present: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    rule: LinkRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that satisfy ``rule`` on their common days, checked in double precision."""
    linked = np.zeros(len(a), bool)
    batch_size = max(1, _VERIFY_CELLS // values.shape[1])
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        common = present[a[batch]] & present[b[batch]]
        products = _normalize_rows(values[a[batch]], common) * _normalize_rows(
            values[b[batch]], common
        )
        is_correlated = products.sum(axis=1) >= rule.min_correlation
        linked[batch] = is_correlated & (common.sum(axis=1) >= rule.min_common)
    return a[linked], b[linked]


def _merge_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each pair's components with union-find; a component's root is its smallest member."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
