"""Run a named corpus query on a folder of corpus tables, and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedloom.llm import queries
from feedloom.session import build_session
from feedloom.sinks.files import write_table

QUERIES = (
    queries.page_main_texts,
    queries.quality_scores,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.near_duplicate_embeddings,
    queries.nearest_embeddings,
    queries.personal_data_spans,
    queries.source_mix_account,
    queries.token_digests,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m feedloom.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a path that doesn't exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_table(queries_by_name[args.name](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
