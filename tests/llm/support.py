"""Helpers for building small test corpora, and reference implementations of several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row key digest copy a b root run size variant runs new node value bucket".split()
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential ids starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_extra_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with internal and output names, plus a map with a dotted name."""
    extra_cols = {
        name: F.lit(f"own {name}") for name in (*INTERNAL_COLUMN_NAMES, *output_cols)
    }
    return df.withColumns({**extra_cols, "x.y": F.create_map(F.lit(1), F.lit(2))})


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows and all(row["x.y"] == {1: 2} for row in rows)
    assert all(
        row[name] == f"own {name}" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_unique_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(count)
    ]


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def uses_python_udf(result: DataFrame) -> bool:
    plan = result._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
