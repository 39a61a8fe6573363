"""Named queries that each run one corpus operator over a full table and return per-row results."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.bpe import Vocabulary
from feedloom.llm.crf import ChainModel
from feedloom.llm.extraction import extract_main_text, fit_token_weights
from feedloom.llm.mixing import Mix, plan_mix
from feedloom.llm.near_duplicates import near_duplicate_groups
from feedloom.llm.neighbours import nearest_neighbours
from feedloom.llm.pii_patterns import PII_KINDS
from feedloom.llm.quality import fit_quality_model, score_quality
from feedloom.llm.repeats import remove_repeats
from feedloom.llm.sanitisation import TERM, sanitise
from feedloom.llm.semantic_duplicates import semantic_duplicate_groups
from feedloom.llm.sharding import assign_shards, shard_for_key, write_shards
from feedloom.llm.tables import read_corpus_table
from feedloom.llm.tokenization import ID_BYTES, encode_and_decode
from feedloom.workspace import create_work_folder

# Minimum score for a document to be classified as good.
QUALITY_THRESHOLD = 0.3
SHARDS = 8
VOCABULARY_FILE = "byte_bpe_50k.json"


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def standard_quality_model(spark: SparkSession, data_dir: str) -> ChainModel:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 150% of the corpus, cycling source weights 3, 1, 2, with at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def standard_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary, by default from ``TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        str(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans replaced during sanitisation."""

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    pii_spans = F.filter("spans", lambda span: span.kind != TERM.name)
    return sanitise(_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in PII_KINDS),
        F.sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM.name).alias("n_term"),
    )


def source_mix_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per document: its own, its source's total and target, and in the mix."""
    return standard_mix(read_corpus_table(spark, data_dir, "documents")).account()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        _texts(spark, data_dir), standard_vocabulary(), packed=True
    ).select(
        "doc_id",
        F.expr(f"length(token_ids) div {ID_BYTES}").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    return score_quality(
        _texts(spark, data_dir), standard_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on at least 80% word bigram overlap."""
    return near_duplicate_groups(
        _texts(spark, data_dir), shingle_words=2, threshold=0.8
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one with an id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding one more.

    The shards are written to the shared folder, and the results are computed by reading them back.
    """
    sharded = assign_shards(_texts(spark, data_dir), SHARDS)
    path = f"{create_work_folder(spark, 'shards')}/documents"
    write_shards(sharded, path)
    stored = spark.read.schema(sharded.schema).parquet(path)
    content = F.coalesce("text", F.lit("")).cast("binary")
    return stored.select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group within its label, at cosine similarity >= 0.93."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return semantic_duplicate_groups(vectors, threshold=0.93, label_column="label")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of the remaining text.

    A word is removed if it is part of a 20-word window that occurs earlier in the corpus.
    """
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s\s+|[\x09-\x0D]", " "
    )
    return remove_repeats(_texts(spark, data_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
