"""Column expressions shared by the corpus operators. None of them uses a Python UDF."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A fold copies its accumulator array on every append, so long arrays are folded in chunks.
FOLD_CHUNK_SIZE = 256

Combine = Callable[[Column, Column], Column]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def valid_text_col(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name)), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_struct(df: DataFrame, without: Collection[str] = ()) -> Column:
    """Nest the columns in a struct to avoid name collisions with an operator's temporary ones."""
    return F.struct(
        *(quoted_col(name) for name in df.columns if name.lower() not in without)
    )


def row_digest(df: DataFrame) -> Column:
    """Hash the values of all columns, regardless of type."""
    return F.xxhash64(row_struct(df).cast("string"))


def with_evaluated(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace an expensive column so later filters and projections don't re-evaluate it."""
    return df.withColumn(name, value).withColumn(
        name, F.explode(F.array(quoted_col(name)))
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Combine) -> Column:
    """Return the n + 1 accumulator values from folding an array of n integers, starting at 0."""

    def scan(chunk: Column, initial: Column) -> Column:
        return F.aggregate(
            chunk,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(FOLD_CHUNK_SIZE))
        return F.transform(starts, lambda start: F.slice(array, start, FOLD_CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            return F.transform(
                chunks,
                lambda chunk, i: F.slice(scan(chunk, prefixes[i]), 1, FOLD_CHUNK_SIZE),
            )

        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        return F.flatten(bind(scan(totals, F.lit(0)), scan_from_prefixes))

    return bind(bind(values, split_into_chunks), scan_chunks)
