"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.workspace import ScratchTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, its component's smallest node.

    The roots themselves have no row in the result.
    """
    with ScratchTables() as scratch:
        graph = scratch.store(_normalize_edges(edges), "edges")
        while not _is_star_forest(graph):
            for step in (_large_star, _small_star):
                graph = scratch.store(step(graph, scratch), "edges")
                scratch.keep_only(graph)
        return scratch.hand_over(graph).selectExpr("a AS node", "b AS root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _with_min_neighbour(
    graph: DataFrame, endpoint: str, scratch: ScratchTables
) -> DataFrame:
    """Add ``least``, the minimum of the edge's ``endpoint`` node and that node's neighbours."""
    min_neighbours = (
        graph.groupBy("a")
        .agg(F.min("b").alias("least"))
        .withColumnRenamed("a", endpoint)
    )
    # Materialize the aggregate first, or Spark cannot split a high-degree node's skewed partition.
    joined = graph.join(scratch.store(min_neighbours, "neighbours"), endpoint, "left")
    return joined.withColumn("least", F.coalesce("least", endpoint))


def _large_star(graph: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(graph, "b", scratch)
        .selectExpr("a", "least AS b")
        .distinct()
    )


def _small_star(graph: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = _with_min_neighbour(graph, "a", scratch)
    return edges.selectExpr("if(b = least, a, b) AS a", "least AS b").distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node either is a root or has exactly one edge, to its root."""
    endpoints = graph.selectExpr(
        "inline(array(struct(a AS node, 1 AS up), struct(b AS node, 0 AS up)))"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(up) = 1 AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
