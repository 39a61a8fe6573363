"""Schema inference, previews and column profiling for delimited files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.delimited.cells import (
    SEPARATOR,
    TYPES,
    column_names,
    split_data_lines,
    data_lines,
    parse_cell,
)
from feedloom.functions.numbers import read_decimal
from feedloom.sources.lines import read_lines
from feedloom.sources.tables import table_path

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


class InferredColumn(NamedTuple):
    """A column's name and inferred type. ``name`` is None if the header cell is empty."""

    name: str | None
    data_type: str


def infer_columns(lines: DataFrame, separator: str = SEPARATOR) -> list[InferredColumn]:
    """Infer each column's name and the narrowest of ``TYPES`` that fits its values in all files."""
    names = column_names(lines, separator)
    cells_df = split_data_lines(lines, len(names), separator).selectExpr(
        "posexplode(cells) AS (at, cell)"
    )
    type_ranks = [
        F.when(parse_cell(F.col("cell"), t).isNotNull(), rank)
        for rank, t in enumerate(TYPES)
    ]
    max_ranks = dict(
        cells_df.dropna().groupBy("at").agg(F.max(F.coalesce(*type_ranks))).collect()
    )
    return [
        InferredColumn(name, TYPES[max_ranks.get(i, -1)])
        for i, name in enumerate(names)
    ]


def read_inferred(
    spark: SparkSession,
    path: str,
    separator: str = SEPARATOR,
    num_rows: int | None = None,
) -> DataFrame:
    """Read the files as one DataFrame, inferring the schema in an extra pass over all the data.

    If ``num_rows`` is set, return only the first ``num_rows`` rows in file and line order.
    """
    lines = read_lines(spark, path)
    columns = infer_columns(lines, separator)
    selected_lines = lines if num_rows is None else _first_data_lines(lines, num_rows)
    return split_data_lines(selected_lines, len(columns), separator).select(
        *(
            F.get("cells", i).cast(column.data_type).alias(column.name or f"_c{i}")
            for i, column in enumerate(columns)
        )
    )


def preview(
    spark: SparkSession,
    path: str,
    separator: str = SEPARATOR,
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Unpivot the first ``num_rows`` rows to one row per cell, with column name and inferred type."""
    lines = read_lines(spark, path)
    columns = infer_columns(lines, separator)
    log.info(
        "schema of %s: %s",
        path,
        ", ".join(f"{name} {dtype}" for name, dtype in columns),
    )

    sorted_rows = F.expr(
        "sort_array(collect_list(struct(file_id, line_no, cells))) AS rows"
    )
    return (
        split_data_lines(_first_data_lines(lines, num_rows), len(columns), separator)
        .agg(sorted_rows)
        .selectExpr("posexplode(rows.cells) AS (row_at, cells)")
        .selectExpr("row_at + 1 AS row_no", "posexplode(cells) AS (at, cell)")
        .withColumn(
            "column_name", _lookup_by_column_index([column.name for column in columns])
        )
        .withColumn(
            "data_type",
            _lookup_by_column_index([column.data_type for column in columns]),
        )
        .selectExpr(
            "row_no",
            "at + 1 AS column_no",
            "column_name",
            "data_type",
            "if(data_type = 'string', cell, null) AS text_value",
            "if(data_type = 'string', null, double(cell)) AS number_value",
        )
    )


def profile(spark: SparkSession, path: str, separator: str = SEPARATOR) -> DataFrame:
    """Compute each column's null count, distinct count, maximum length and numeric statistics.

    Cells are pre-aggregated by value so that each distinct value is parsed only once.
    """
    lines = read_lines(spark, path)
    names = column_names(lines, separator)
    cells_df = split_data_lines(lines, len(names), separator).selectExpr(
        "posexplode(cells) AS (at, cell)"
    )
    zero_counts_df = spark.range(len(names)).selectExpr("int(id) AS at", "0L AS count")
    return (
        cells_df.groupBy("at", "cell")
        .count()
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .withColumn("number", read_decimal(F.col("cell")))
        .withColumn("numbers", F.expr("nvl2(number, count, 0)"))
        .groupBy(
            F.expr("at + 1 AS column_no"),
            _lookup_by_column_index(names).alias("column_name"),
        )
        .agg(
            F.expr("sum(nvl2(cell, 0, count)) AS null_count"),
            F.expr("sum(nvl2(cell, count, 0)) AS value_count"),
            F.expr("count(cell) AS distinct_count"),
            F.expr("max(length(cell)) AS max_length"),
            F.expr("sum(numbers) AS number_count"),
            F.expr("min(number) AS min_number"),
            F.expr("max(number) AS max_number"),
            F.expr("try_divide(sum(number * count), sum(numbers)) AS mean_number"),
        )
    )


def _first_data_lines(lines: DataFrame, num_rows: int) -> DataFrame:
    return data_lines(lines).orderBy("file_id", "line_no").limit(num_rows)


def _lookup_by_column_index(values: Sequence[str | None]) -> Column:
    return F.get(F.lit(list(values)).cast("array<string>"), "at")


def bank_csv_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inferred schema and first ten rows of the bank CSV files."""
    return preview(spark, table_path(data_dir, "bank_lines"))


def bank_csv_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the bank CSV files with an inferred schema."""
    return read_inferred(spark, table_path(data_dir, "bank_lines"))


def bank_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the bank CSV files to help choose a schema."""
    return profile(spark, table_path(data_dir, "bank_lines"))
