"""Group linked rows into connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.arrays import union_components
from feedloom.llm.batches import coalesce_batches
from feedloom.operators.components import connected_components
from feedloom.workspace import ScratchTables

EDGES_PER_TASK = 1_000_000


def linked_groups(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, the minimum id in its component.

    Root nodes are omitted. Each task first contracts its own edges into star graphs, so the
    distributed passes only need to merge components that span partitions.
    """
    with ScratchTables() as scratch:
        stored_df = scratch.store(edges.select("a", "b"), "links")
        coalesced_df = stored_df.coalesce(stored_df.count() // links_per_task + 1)
        contracted_df = coalesced_df.mapInArrow(
            lambda batches: _contract_edges(batches, links_per_task), "a long, b long"
        )
        return connected_components(contracted_df)


def _contract_edges(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, batch_size):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        roots = ids[union_components(np.arange(len(ids)), *np.split(node_indices, 2))]
        yield pa.record_batch({"a": ids[ids != roots], "b": roots[ids != roots]})
