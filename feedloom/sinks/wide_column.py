"""Keyed result tables in Apache Cassandra, written with the Spark Cassandra Connector.

Configure hosts and credentials in the session's ``spark.cassandra.*`` settings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.sinks.keyed import Layout

# Sentinels for null and empty keys, which Cassandra rejects but are distinct groups in the results.
NULL_KEY = "<null>"
EMPTY_KEY = "<empty>"

_WINDOW_BOUNDS = ("start_time", "end_time")


@dataclass(frozen=True)
class WideColumnTable:
    """A ``KeyedSink`` for a wide-column store that treats appends as upserts."""

    keyspace: str
    layout: Layout
    connector: str = "org.apache.spark.sql.cassandra"

    def upsert(self, df: DataFrame) -> None:
        string_keys = [
            name for name, dtype in self.layout.key.items() if dtype == "string"
        ]
        encoded_keys = {
            name: F.expr(
                f"nvl(if(`{name}` = '', '{EMPTY_KEY}', `{name}`), '{NULL_KEY}')"
            )
            for name in string_keys
        }
        writer = (
            self.layout.conform(df)
            .withColumns(encoded_keys)
            .write.format(self.connector)
        )
        writer.options(keyspace=self.keyspace, table=self.layout.name).mode(
            "append"
        ).save()

    def create_statement(self) -> str:
        """Return the CREATE TABLE CQL, partitioned by series and clustered latest window first."""
        column_defs = [
            f"{name} {'text' if dtype == 'string' else dtype.partition('(')[0]}"
            for name, dtype in self.layout.columns.items()
        ]
        partition_key = ", ".join(self.layout.series)
        clustering_cols = [name for name in _WINDOW_BOUNDS if name in self.layout.key]
        primary_key = (
            f"PRIMARY KEY ({', '.join([f'({partition_key})', *clustering_cols])})"
        )
        order = ", ".join(
            f"{name} {direction}"
            for name, direction in zip(clustering_cols, ("DESC", "ASC"))
        )
        body = ",\n    ".join([*column_defs, primary_key])
        suffix = f" WITH CLUSTERING ORDER BY ({order});" if clustering_cols else ";"
        table_name = f"{self.keyspace}.{self.layout.name}"
        return f"CREATE TABLE IF NOT EXISTS {table_name} (\n    {body}\n){suffix}"
