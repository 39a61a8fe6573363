"""A fake for the broker and store connectors, which require servers and extra packages.

It records the options it receives, serves fixed records and captures the rows written to it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


class FakeConnector:
    def __init__(
        self, spark: SparkSession, folder: Path, records: Sequence[tuple] = ()
    ) -> None:
        self.name = f"stand_in_{uuid.uuid4().hex}"
        self._folder = folder / self.name
        self._folder.mkdir()
        spark.dataSource.register(
            _make_data_source(self.name, self._folder, list(records))
        )

    def options(self) -> dict[str, str]:
        """Return the options of the latest read or write, with lowercase keys."""
        return json.loads((self._folder / "_options").read_text())

    def received(self) -> pa.Table:
        return pq.read_table(self._folder)


def _make_data_source(
    name: str, folder: Path, records: list[tuple]
) -> type[DataSource]:
    """Build a data source from local classes so they are pickled by value for Python workers."""

    class Reader(DataSourceReader):
        def read(self, partition):
            yield from records

    class StreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["next"] : end["next"]])

    class Writer(DataSourceArrowWriter):
        def write(self, batches):
            for batch in batches:
                pq.write_table(pa.table(batch), folder / uuid.uuid4().hex)
            return WriterCommitMessage()

    class Connector(DataSource):
        def __init__(self, options):
            super().__init__(options)
            (folder / "_options").write_text(json.dumps(dict(options)))

        @classmethod
        def name(cls):
            return name

        def schema(self):
            return KAFKA_RECORD_SCHEMA

        def reader(self, schema):
            return Reader()

        def simpleStreamReader(self, schema):
            return StreamReader()

        def writer(self, schema, overwrite):
            return Writer()

    return Connector
