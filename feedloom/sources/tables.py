"""Readers for the standard input tables at ``<data_dir>/<name>.parquet`` (file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.folders import Folder
from feedloom.schemas import TABLES

# Spark's minimum file split size. Even this much compressed text takes seconds to decode.
MIN_SPLIT_BYTES = 4 * 1024**2

# Below this size, the overhead of an extra task exceeds the decoding time.
MIN_PARTITION_BYTES = 192 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_for_decoding(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard message or line table, repartitioning small inputs for parallel decoding."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source at ``path`` has too few splits to use the available cores.

    Decoding a row costs several times as much as shuffling it. Large inputs are not shuffled.
    """
    spark = df.sparkSession
    size_bytes = Folder(spark, path).size_in_bytes()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_PARTITION_BYTES)
    num_splits = size_bytes // MIN_SPLIT_BYTES + 1
    if num_partitions < 2 * num_splits:
        return df
    # Hash partition on IDs and offsets to avoid the sort that precedes a round-robin shuffle.
    return df.repartition(
        num_partitions, *(name for name, dtype in df.dtypes if dtype == "bigint")
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest file first, including files added later."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or glob, so match the single file by glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
