"""Read text files as numbered lines: ``file_id``, ``line_no`` (1-based) and ``line_text``.

A location is either a line table (a path ending in ``.parquet``) or plain text files (a file,
directory or glob), which use their path as ``file_id``. Large files are read in parallel splits.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.ordering import SLICE, number_sliced_rows
from feedloom.schemas import FILE_LINE
from feedloom.sources.tables import repartition_if_small, stream_parquet


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read all files at ``location`` as numbered lines."""
    if _is_line_table(location):
        return repartition_if_small(
            spark.read.schema(FILE_LINE).parquet(location), location
        )
    return add_line_numbers(_with_file_metadata(spark.read.text(location)))


def stream_lines(spark: SparkSession, location: str) -> DataFrame:
    """Stream whole files as they arrive. Call ``add_line_numbers`` on each micro-batch."""
    if _is_line_table(location):
        return stream_parquet(spark, location, FILE_LINE)
    return _with_file_metadata(spark.readStream.text(location))


def stream_text(spark: SparkSession, location: str) -> DataFrame:
    """Stream only ``line_text`` from a directory of text files or from ``socket://host:port``.

    The socket source is for testing only: its data cannot be replayed after a restart.
    """
    url = urlsplit(location)
    if url.scheme == "socket":
        lines_df = spark.readStream.load(
            format="socket", host=url.hostname, port=url.port
        )
    else:
        lines_df = spark.readStream.text(location)
    return lines_df.withColumnRenamed("value", "line_text")


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers without a shuffle. Already numbered input is returned unchanged."""
    if "line_no" in lines_df.columns:
        return lines_df
    numbered_df = number_sliced_rows(lines_df, {"lines_before": ["file_id"]})
    return numbered_df.selectExpr("file_id", "lines_before + 1 AS line_no", "line_text")


def file_id_type(location: str) -> str:
    """Return the SQL type of ``file_id`` for the files at ``location``."""
    return "bigint" if _is_line_table(location) else "string"


def _is_line_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_id",
        f"_metadata.file_block_start AS {SLICE}",
        "value AS line_text",
    )
