"""Corpus tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a directory).

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality, toxic
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding, label
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))
