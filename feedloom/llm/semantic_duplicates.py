"""Near-duplicate detection for embeddings, compared within spherical k-means cells.

This follows Abbas et al., "SemDeDup" (2023), with one addition to preserve links across cell
boundaries: a vector is also replicated to higher-numbered cells whose boundary is within the link
distance. Two linked vectors in different cells are both that close to the boundary, so they are
compared exactly once.

Identical vectors are collapsed into one weighted point. Each cell is split into blocks. A task
multiplies two blocks and returns per-point link counts and a spanning forest instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import counts_to_offsets, union_components
from feedloom.llm.batches import to_list_array
from feedloom.llm.columns import quoted_col
from feedloom.llm.groups import linked_groups
from feedloom.llm.spherical_cells import ROWS_PER_BATCH, fit_centroids, place
from feedloom.llm.vectors import is_valid_vector, to_matrix, normalize_rows
from feedloom.workspace import ScratchTables, materialize

SAMPLE_ROWS_PER_CELL = 16
COSINES_PER_BATCH = 2**20
VECTOR_SPACE_COLUMNS = ["label", "dimensions"]


def semantic_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    label_column: str | None = None,
    cells: int | None = None,
    border_share: float = 1.0,
    max_sample: int = 32_768,
    block_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors, returning vec_id, n_links, component_id and kept for each id.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold`` and,
    when ``label_column`` is set, their labels match. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true when it equals ``vec_id``.

    The centroids are fitted on at most ``max_sample`` vectors and shared by all labels. By default
    their number grows with the square root of the largest label's size. They affect performance
    only, never the result. A ``border_share`` below 1 reduces replication and cost, but may miss
    links.

    Vectors are never linked if they are null, zero, contain a null or non-finite component, have a
    null label or differ in dimension. Rows are deduplicated by id, keeping the minimum valid entry.
    Rows with a null id and all other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine threshold must lie from -1 to 1, not {threshold}")
    margin = border_share * math.sqrt(2 - 2 * threshold)
    deduplicated = _deduplicate_by_id(vectors, id_column, vector_column, label_column)
    with ScratchTables() as scratch:
        entries = scratch.store(deduplicated, "vectors")
        points = scratch.store(_weighted_points(entries), "points")
        centroids = _fit_sample_centroids(points, cells, max_sample)
        assignments = points.drop("digest").mapInArrow(
            lambda batches: _assign_points_to_cells(batches, centroids, margin),
            f"{points.drop('digest').schema.toDDL()}, home int, visits array<int>",
        )
        tiles = _assign_tiles(scratch.store(assignments, "cells"), block_rows, scratch)
        tile_results = tiles.groupBy(
            *VECTOR_SPACE_COLUMNS, "cell", "row_block", "column_block"
        ).applyInArrow(
            lambda tile: _compare_tile(tile, threshold),
            "point long, links long, root long",
        )
        point_results = _aggregate_links_and_roots(
            points, scratch.store(tile_results, "links")
        )
        valid_entries = entries.join(scratch.store(point_results, "verdicts"), "digest")
        result = valid_entries.selectExpr(
            "vec_id", "links AS n_links", "root AS component_id"
        ).union(entries.filter(F.isnull("digest")).selectExpr("vec_id", "0L", "vec_id"))
        return materialize(
            result.withColumn("kept", F.expr("vec_id = component_id")), "groups"
        )


def _aggregate_links_and_roots(points: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Return the per-vector link count and the component root for each point's digest."""
    components = linked_groups(
        tile_results.filter("point != root").selectExpr("point AS a", "root AS b")
    )
    return (
        points.join(
            tile_results.groupBy("point").agg(F.sum("links").alias("links")),
            "point",
            "left",
        )
        .join(components, F.col("point") == F.col("node"), "left")
        .selectExpr(
            "digest", "nvl(links, 0) + weight - 1 AS links", "nvl(root, point) AS root"
        )
    )


def _deduplicate_by_id(
    vectors: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Return one ``entry`` (label, vector) and 128-bit ``digest`` per vec_id, both null if invalid."""
    label = quoted_col(label_column) if label_column else F.lit(0)
    vector = quoted_col(vector_column)
    entry = F.struct(label.alias("label"), vector.alias("vector"))
    entries = vectors.select(
        quoted_col(id_column).cast("long").alias("vec_id"),
        F.when(label.isNotNull() & is_valid_vector(vector), entry).alias("entry"),
    )
    deduplicated = (
        entries.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min("entry").alias("entry"))
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "entry").alias(half) for half in ("low", "high"))
    )
    return deduplicated.withColumn("digest", F.when(F.isnotnull("entry"), digest))


def _weighted_points(entries: DataFrame) -> DataFrame:
    by_digest = entries.dropna(subset="digest").groupBy("digest")
    points = by_digest.agg(
        F.min("vec_id").alias("point"),
        F.count("*").alias("weight"),
        F.first("entry.label").alias("label"),
        F.first("entry.vector").alias("vector"),
    )
    return points.withColumn("dimensions", F.size("vector"))


def _fit_sample_centroids(
    points: DataFrame, cells: int | None, max_sample: int
) -> np.ndarray:
    largest_group = (
        points.groupBy(*VECTOR_SPACE_COLUMNS)
        .count()
        .orderBy(F.desc("count"), "dimensions")
        .first()
    )
    if largest_group is None:
        return np.ones((1, 1))
    cells = (
        cells
        or min(
            math.isqrt(largest_group["count"] // 32), max_sample // SAMPLE_ROWS_PER_CELL
        )
        + 1
    )
    same_dim_points = points.filter(F.col("dimensions") == largest_group["dimensions"])
    sample = (
        same_dim_points.orderBy(F.xxhash64("point"))
        .limit(max_sample)
        .select("vector")
        .toArrow()
    )
    return fit_centroids(normalize_rows(to_matrix(sample["vector"])), cells)


def _assign_points_to_cells(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, margin: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimensions in pc.unique(batch["dimensions"]):
            same_dim_points = batch.filter(pc.equal(batch["dimensions"], dimensions))
            for start in range(0, len(same_dim_points), ROWS_PER_BATCH):
                points = same_dim_points.slice(start, ROWS_PER_BATCH)
                primary_cells, is_near = place(
                    normalize_rows(to_matrix(points["vector"])), centroids, margin
                )
                nearby_cells = np.nonzero(is_near)[1].astype(np.int32)
                replica_cells = to_list_array(
                    nearby_cells, counts_to_offsets(is_near.sum(axis=1))
                )
                assigned = points.append_column(
                    "home", pa.array(primary_cells, pa.int32())
                )
                yield assigned.append_column("visits", replica_cells)


def _assign_tiles(
    assignments: DataFrame, block_rows: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each point to every tile (block pair) that includes one of its blocks.

    Blocks of a cell's primary points are numbered before replica blocks and form the tile rows.
    """
    members = assignments.withColumn(
        "cell", F.explode(F.array_append("visits", F.col("home")))
    )
    members = members.withColumn("at_home", F.expr("cell = home"))
    block_counts = members.groupBy(*VECTOR_SPACE_COLUMNS, "cell").agg(
        F.ceil(F.count_if("at_home") / block_rows).alias("own"),
        F.ceil(F.count_if(~F.col("at_home")) / block_rows).alias("guests"),
    )
    joined = members.join(
        scratch.store(block_counts.filter("own > 0"), "blocks"),
        [*VECTOR_SPACE_COLUMNS, "cell"],
    )
    block_pairs = joined.selectExpr(
        "* EXCEPT (home, visits, at_home, own, guests)",
        "if(at_home, pmod(xxhash64(point), own), own + pmod(xxhash64(point), guests)) AS block",
        "explode(sequence(0, if(at_home, own + guests, own) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "* EXCEPT (other)",
        "least(block, other) AS row_block",
        "greatest(block, other) AS column_block",
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = normalize_rows(to_matrix(tile["vector"]))
    weights = tile["weight"].to_numpy()
    rows = np.flatnonzero(pc.equal(tile["block"], tile["row_block"]))
    columns = np.flatnonzero(pc.equal(tile["block"], tile["column_block"]))
    column_vectors = unit_vectors[columns].T
    is_diagonal = np.array_equal(rows, columns)
    link_counts = np.zeros(len(tile), dtype=np.int64)
    roots = np.arange(len(tile))
    batch_size = COSINES_PER_BATCH // (len(columns) + 1) + 1
    for start in range(0, len(rows), batch_size):
        batch_rows = rows[start : start + batch_size]
        column_offset = start if is_diagonal else 0
        # The cosine similarity of parallel vectors may round to just below 1.
        is_linked = unit_vectors[batch_rows] @ column_vectors[:, column_offset:] >= min(
            threshold, 1 - 1e-15
        )
        row, column = np.nonzero(np.triu(is_linked, 1) if is_diagonal else is_linked)
        src = batch_rows[row]
        dst = columns[column_offset + column]
        np.add.at(link_counts, src, weights[dst])
        np.add.at(link_counts, dst, weights[src])
        roots = union_components(roots, src, dst)
    points = tile["point"].to_numpy()
    return pa.table(
        {"point": points, "links": link_counts, "root": points[roots]}
    ).filter(link_counts > 0)
