"""Load delimited files with an explicit schema in a single pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.delimited.cells import SEPARATOR, split_data_lines, parse_cell
from feedloom.functions.staging import with_computed
from feedloom.sinks.files import write_table
from feedloom.sources.lines import read_lines
from feedloom.sources.tables import table_path
from feedloom.workspace import create_work_folder

BANK_COLUMNS = {
    "acct": "bigint",
    "age": "int",
    "job": "string",
    "bal": "double",
    "visits": "int",
    "note": "string",
}


def load(
    spark: SparkSession,
    input_path: str,
    schema: Mapping[str, str],
    output_path: str,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Load delimited files, mapping fields by position to the names and types in ``schema``.

    Writes and returns all data lines, partitioned by ``outcome``. Valid rows are typed and marked
    'loaded'. Lines with the wrong field count or an invalid value are 'quarantined' with their raw
    text and a reject reason.
    """
    cells_df = split_data_lines(read_lines(spark, input_path), len(schema), separator)
    parsed_columns = {}
    reason = F.when(F.col("uneven"), "wrong_field_count")
    for i, (name, data_type) in enumerate(schema.items()):
        cell = F.get("cells", i)
        parsed_columns[f"value_{i}"] = parse_cell(cell, data_type)
        reason = reason.when(cell.isNotNull() & F.isnull(f"value_{i}"), f"bad_{name}")

    validated_df = with_computed(cells_df, **parsed_columns).withColumn(
        "reason", reason
    )
    output_df = validated_df.select(
        "file_id",
        "line_no",
        *(
            F.expr(f"nvl2(reason, null, value_{i})").alias(name)
            for i, name in enumerate(schema)
        ),
        F.expr("nvl2(reason, line_text, null) AS line_text"),
        "reason",
        F.expr("nvl2(reason, 'quarantined', 'loaded') AS outcome"),
    )
    return write_table(output_df, output_path, ["outcome"])


def bank_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bank CSV files into a typed table, quarantining invalid lines."""
    output_path = f"{create_work_folder(spark, 'bank-load')}/accounts"
    output_df = load(
        spark, table_path(data_dir, "bank_lines"), BANK_COLUMNS, output_path
    )
    return output_df.filter("outcome = 'loaded'").select(
        "file_id", "line_no", *BANK_COLUMNS
    )
