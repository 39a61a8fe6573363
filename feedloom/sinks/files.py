"""Atomic file writes.

Data is written to a hidden staging directory that is renamed on success. Readers never see partial
output, failed writes are cleaned up, and existing data is never overwritten.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.folders import Folder, OwnedFolder
from feedloom.sources.tables import create_empty_df


@contextmanager
def draft_in(spark: SparkSession, parent: str) -> Iterator[OwnedFolder]:
    """Yield a hidden staging directory under ``parent``, deleting it on exit unless published."""
    staging_dir = OwnedFolder(spark, parent, "_draft")
    try:
        yield staging_dir
    finally:
        staging_dir.discard()


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` if the block succeeds."""
    target_dir = Folder(spark, path)
    if target_dir.exists():
        raise FileExistsError(f"{path} exists already")
    with draft_in(spark, posixpath.dirname(path.rstrip("/")) or ".") as staging_dir:
        yield staging_dir.path
        staging_dir.publish_as(target_dir)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    with new_folder(df.sparkSession, path) as staging_path:
        df.write.mode("append").partitionBy(*partition_by).parquet(staging_path)
    return _read_with_same_schema(df, path)


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write delimited files with headers to a new directory."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    with new_folder(df.sparkSession, path) as staging_path:
        df.write.mode("append").csv(
            staging_path, sep=separator, header=True, **whitespace_options
        )


def write_batch(
    df: DataFrame,
    table_path: str,
    batch_name: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a batch to a table and read it back. Use ``read_batches`` to read the whole table.

    The write is idempotent when ``batch_name`` is given.
    """
    spark = df.sparkSession
    path = f"{table_path}/batch={batch_name or uuid.uuid4()}"
    if Folder(spark, path).exists():
        # A stateful query commits its state while computing the batch, so it must still run.
        df.write.format("noop").mode("append").save()
        return _read_with_same_schema(df, path)
    return write_table(df, path, partition_by)


def read_batches(
    spark: SparkSession, table_path: str, schema: StructType | str
) -> DataFrame:
    """Read all batches of a table, or return an empty DataFrame if none have been written."""
    if not Folder(spark, table_path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(table_path).drop("batch")


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
