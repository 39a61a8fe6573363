"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, sanitise, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.columns import row_struct
from feedloom.llm.near_duplicates import drop_near_duplicates
from feedloom.llm.quality import score_quality
from feedloom.llm.queries import (
    QUALITY_THRESHOLD,
    standard_mix,
    standard_quality_model,
    standard_vocabulary,
)
from feedloom.llm.sanitisation import sanitise
from feedloom.llm.tables import read_corpus_table
from feedloom.llm.tokenization import encode_and_decode
from feedloom.workspace import ScratchTables, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality threshold, including those with null text or no words."""
    nested_df = docs.select(row_struct(docs).alias("row"), "text")
    scored_df = score_quality(nested_df, standard_quality_model(spark, sf_dir))
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID.

    Duplicate rows are kept once. Documents with null text or no words never match and are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute ``n_chars``.

    No rows are dropped. Rows with nothing to mask, including null and empty texts, are unchanged.
    """
    masked_df = sanitise(_nest_unused_columns(docs, "text", "n_chars"))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return _unnest_columns(
        masked_df.withColumn("n_chars", n_chars), docs, "text", "n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the source mix, in mix order.

    Null is treated as its own source, duplicate rows count separately, and documents with no words
    are never sampled.
    """
    nested_df = _nest_unused_columns(docs, "doc_id", "text", "source")
    mixed_df = standard_mix(nested_df).apply_to(nested_df).orderBy("slot", "position")
    return _unnest_columns(mixed_df, docs, "doc_id", "text", "source")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its tokens decode back to the original text.

    Returns doc_id, lang, source, token_ids, n_tokens and round_trip. Null and empty texts have no
    tokens.
    """
    text = F.coalesce("text", F.lit(""))
    hashed_df = docs.select(
        "doc_id", "lang", "source", "text", F.xxhash64(text).alias("digest")
    )
    return encode_and_decode(hashed_df, standard_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("digest")).alias("round_trip"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next.

    An empty input table produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchTables() as scratch:
        for name, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
            scratch.keep_only(docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _nest_unused_columns(docs: DataFrame, *used_columns: str) -> DataFrame:
    """Select ``used_columns`` and nest the rest in a struct so operators can't overwrite them."""
    return docs.select(
        *used_columns, row_struct(docs, without=used_columns).alias("others")
    )


def _unnest_columns(
    nested_df: DataFrame, docs: DataFrame, *used_columns: str
) -> DataFrame:
    others = F.col("others")
    columns = (
        name if name in used_columns else others[name].alias(name)
        for name in docs.columns
    )
    return nested_df.select(*columns)
