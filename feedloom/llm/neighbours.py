"""Approximate nearest neighbours by Euclidean distance, over a sharded collision-counting index.

Vectors are hash-partitioned by id into shards, and queries into blocks, so a frequent vector cannot
cause skew. Each task indexes one shard, searches it for one block of queries and emits only the
top-k results per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.collision_index import CollisionIndex, LSHParams
from feedloom.llm.columns import quoted_col
from feedloom.llm.vectors import is_valid_vector, to_matrix
from feedloom.workspace import materialize

QUERIES_PER_BATCH = 256

# Takes a shard's vectors and returns a function from queries to distances (NaN if not computed).
Searcher = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    lsh_params: LSHParams = LSHParams(),
    shard_rows: int = 8_192,
    block_rows: int = 32_768,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest as query_id, rank (1-based), vec_id and score.

    ``score`` is the exact distance in double precision, with ties broken by the smaller id. A query
    never matches its own id, and returns all candidates if there are fewer than ``k``.

    Rows with a null id are excluded, as are vectors that are null, zero or contain a null or
    non-finite component. Only vectors of equal length are compared. Duplicate ids keep the vector
    that sorts first. Other columns are ignored, and empty input on either side returns no rows.
    """

    def build_search(shard: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        index = CollisionIndex(shard, lsh_params)
        # Request k + 1 because the results may include the query itself.
        return lambda batch: index.search(batch, k + 1)

    tables = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    return _search(*tables, k, build_search, shard_rows, block_rows)


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Compute recall@k of ``results`` for ``queries`` against brute-force ground truth."""

    def build_search(shard: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        return lambda batch: np.array(
            [np.linalg.norm(shard - query, axis=1) for query in batch]
        )

    tables = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    ground_truth = _search(
        *tables, k, build_search, shard_rows=8_192, block_rows=32_768
    )
    retrieved = results.select("query_id", "vec_id", F.lit(True).alias("listed"))
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    hits, total = joined.agg(F.count("listed"), F.count("*")).first()
    return hits / total if total else 1.0


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(vector_column).alias("vector"),
    )
    valid = vectors.filter(F.isnotnull("id") & is_valid_vector(F.col("vector")))
    return materialize(
        valid.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    searcher: Searcher,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    counts = {
        "shard": vectors.count() // shard_rows + 1,
        "block": queries.count() // block_rows + 1,
    }

    def assign_tiles(df: DataFrame, partition_by: str, replicate_by: str) -> DataFrame:
        return df.select(
            "*",
            F.lit(partition_by == "block").alias("is_query"),
            F.size("vector").alias("dimensions"),
            F.pmod(F.xxhash64("id"), F.lit(counts[partition_by]))
            .cast("int")
            .alias(partition_by),
            F.explode(F.sequence(F.lit(0), F.lit(counts[replicate_by] - 1))).alias(
                replicate_by
            ),
        )

    tiles = assign_tiles(vectors, "shard", "block").unionByName(
        assign_tiles(queries, "block", "shard")
    )
    candidates = tiles.groupBy("dimensions", "shard", "block").applyInArrow(
        lambda tile: _search_tile(tile, k, searcher),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_tile(tile: pa.Table, k: int, searcher: Searcher) -> pa.Table:
    queries = tile.filter(tile["is_query"]).sort_by("id")
    shard = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    query_ids, vec_ids, scores = [], [], []
    if len(queries) and len(shard):
        ids = shard["id"].to_numpy()
        search = searcher(to_matrix(shard["vector"]))
        for batch in queries.to_batches(QUERIES_PER_BATCH):
            for query_id, distances in zip(
                batch["id"].to_pylist(), search(to_matrix(batch["vector"]))
            ):
                candidates = np.flatnonzero(~np.isnan(distances) & (ids != query_id))
                nearest = candidates[
                    np.argsort(distances[candidates], kind="stable")[:k]
                ]
                query_ids += [query_id] * len(nearest)
                vec_ids += ids[nearest].tolist()
                scores += distances[nearest].tolist()
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_id": pa.array(vec_ids, pa.int64()),
            "score": pa.array(scores, pa.float64()),
        }
    )
