"""Split numbered lines of delimited files into string cells.

Line 1 of every file is a header, and blank lines are skipped. The quote character is a double quote
and the escape character is a backslash. Whitespace is not trimmed, and empty cells are null whether
quoted or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import read_bigint, read_decimal, read_int
from feedloom.functions.staging import with_computed

SEPARATOR = ";"

# Ordered from narrowest to widest; each type accepts all values of the preceding types.
_CELL_PARSERS = {
    "int": read_int,
    "bigint": read_bigint,
    "double": read_decimal,
    "string": lambda c: c,
}
TYPES = tuple(_CELL_PARSERS)


def column_names(lines: DataFrame, separator: str = SEPARATOR) -> list[str | None]:
    """Return the column names in the first file's header, or an empty list if there are no files."""
    header = lines.filter("line_no = 1").orderBy("file_id").select("line_text").first()
    if header is None:
        return []
    text = F.lit(header.line_text or '""')
    options = _options(separator)
    single_row_df = lines.sparkSession.sql("VALUES (0)")
    parsed_df = single_row_df.select(
        F.from_csv(text, F.schema_of_csv(text, options), options)
    )
    num_columns = len(parsed_df.schema[0].dataType)
    return list(
        single_row_df.select(
            F.from_csv(text, _string_schema_ddl(num_columns), options)
        ).first()[0]
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and blank lines."""
    return lines.filter(
        (F.col("line_no") != 1) & F.col("line_text").rlike(r"[^\x00-\x20]")
    )


def split_data_lines(
    lines: DataFrame, num_columns: int, separator: str = SEPARATOR
) -> DataFrame:
    """Split each data line into a ``cells`` array of exactly ``num_columns`` elements.

    Lines with the wrong field count are flagged as ``uneven`` and padded with nulls or truncated.
    """
    options = _options(separator) | {"columnNameOfCorruptRecord": "uneven"}
    parsed_row = F.from_csv(
        "line_text", f"{_string_schema_ddl(num_columns)}, uneven string", options
    )
    cells_sql = ", ".join(f"_row.cell_{i}" for i in range(num_columns))
    return with_computed(data_lines(lines), _row=parsed_row).selectExpr(
        *lines.columns,
        f"cast(array({cells_sql}) AS array<string>) AS cells",
        "_row.uneven IS NOT NULL AS uneven",
    )


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse a cell as one of ``TYPES``, returning null if it is invalid for that type."""
    if data_type not in TYPES:
        raise ValueError(f"a column's type must be one of {TYPES}, not {data_type!r}")
    return _CELL_PARSERS[data_type](cell)


def _options(separator: str) -> dict[str, str]:
    return {"sep": separator, "quote": '"', "escape": "\\"}


def _string_schema_ddl(num_columns: int) -> str:
    return ", ".join(f"cell_{i} string" for i in range(max(num_columns, 1)))
