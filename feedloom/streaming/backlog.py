"""Run a streaming job as a backfill over an existing table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedloom.folders import Folder
from feedloom.schemas import RAW_TABLES, TABLES
from feedloom.session import session_defaults
from feedloom.sinks.keyed import KeyedSink, KeyedTable, Layout
from feedloom.sources.tables import repartition_if_small, stream_parquet, table_path
from feedloom.streaming.jobs import UNTIL_DRAINED, Job
from feedloom.workspace import create_work_folder

BYTES_PER_STATE_PARTITION = 128 * 1024**2

# Starts a job given its input DataFrame, sink, checkpoint directory and trigger interval.
StartJob = Callable[[DataFrame, KeyedSink, str, str | None], Job]


@contextmanager
def state_sized_for(spark: SparkSession, *paths: str) -> Iterator[None]:
    """Derive the state partition count from the input size, unless already set on the session.

    The count is fixed by a query's first batch, and adaptive query execution cannot change it.
    """
    size_bytes = sum(Folder(spark, path).size_in_bytes() for path in paths)
    num_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(num_cores, size_bytes // BYTES_PER_STATE_PARTITION)
        )
    }
    with session_defaults(spark, settings):
        yield


@contextmanager
def backlog(spark: SparkSession, data_dir: str, table: str) -> Iterator[DataFrame]:
    """Yield a standard table as a stream. All rows are available at startup, so none are late."""
    path = table_path(data_dir, table)
    stream_df = stream_parquet(spark, path, TABLES[table])
    with state_sized_for(spark, path):
        yield (
            repartition_if_small(stream_df, path) if table in RAW_TABLES else stream_df
        )


def drain_into_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_job: StartJob,
    table_schema: Layout,
) -> DataFrame:
    """Run a streaming job over a standard table to completion and return its output."""
    work_dir = create_work_folder(spark, table_schema.name)
    result_table = KeyedTable.under(spark, work_dir, table_schema)
    with backlog(spark, data_dir, table) as stream_df:
        start_job(
            stream_df, result_table, f"{work_dir}/checkpoint", UNTIL_DRAINED
        ).wait()
    return result_table.read()
