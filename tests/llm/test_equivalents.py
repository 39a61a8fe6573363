"""Check that corpus queries return the same columns, types and rows as their SQL equivalents."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from feedloom.llm import queries
from feedloom.plans.equivalents import get_equivalent_sql
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.repeated_passages,
    ],
)
def test_matches_equivalent_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(get_equivalent_sql(query)).arrow())
    actual = query(spark, str(data_dir)).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_sorted_rows(expected))
