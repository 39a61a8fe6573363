"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A document's score is the length-weighted mean of its lines' forward-backward marginals, i.e. the
expected fraction of its text that is good. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.batches import to_list_array, text_slices
from feedloom.llm.columns import quoted_col, valid_text_col, with_evaluated
from feedloom.llm.crf import ChainModel, fit_chains
from feedloom.llm.line_features import (
    MEASURES,
    LineMeasures,
    chain_features,
    measure_lines,
)
from feedloom.llm.sampling import sample_by_key

LINES_PER_TRAINING_CHAIN = 16


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ChainModel:
    """Fit the CRF on a hash sample capped at ``max_documents`` and ``max_lines`` total lines.

    ``labels`` classifies documents as good (1) or bad (0), and each line inherits its document's
    label. The sampled lines are concatenated and split into chains across document boundaries, so
    the model also sees transitions between good and bad text.

    Other label values, null ids and texts without words are ignored. A document with multiple
    labels uses the majority label and is dropped on a tie. With no training examples, the model
    scores every line 0.5.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), valid_text_col(text_column).alias("text")
    )
    doc_labels = (
        labels.select(
            quoted_col(id_column).alias("id"),
            quoted_col(label_column).cast("int").alias("mark"),
        )
        .filter("mark IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("mark").alias("mark"))
        .filter("mark != 0.5")
        .join(texts, "id", "left_semi")
    )
    examples = (
        texts.join(F.broadcast(sample_by_key(doc_labels, "id", max_documents)), "id")
        .withColumn("measures", F.arrow_udf(_flat_measures, "array<double>")("text"))
        .groupBy("id", "mark")
        .agg(F.max("measures").alias("measures"))
        .withColumn("lines", F.expr(f"size(measures) div {len(MEASURES)}"))
        .filter(F.col("lines") <= max_lines)
    )
    cumulative_lines = F.sum("lines").over(Window.orderBy(F.xxhash64("id"), "id"))
    bounded = examples.withColumn("so_far", cumulative_lines).filter(
        F.col("so_far") <= max_lines
    )
    sample = bounded.toArrow().sort_by("so_far")

    measures = pc.list_flatten(sample["measures"]).to_numpy().reshape(-1, len(MEASURES))
    is_good = np.repeat(sample["mark"].to_numpy() > 0.5, sample["lines"].to_numpy())
    offsets = np.append(
        np.arange(0, len(is_good), LINES_PER_TRAINING_CHAIN), len(is_good)
    )
    features = np.concatenate(list(chain_features(measures, offsets)))
    return fit_chains(features, is_good.astype(np.int64), offsets)


def score_quality(
    docs: DataFrame, model: ChainModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the document's full text.

    Null texts and texts without words score 0. All rows, including duplicates, and all other
    columns are preserved. Empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines, line_scores in _predict_line_scores(batches, model):
            num_docs = len(lines.offsets) - 1
            doc_indices = np.repeat(np.arange(num_docs), np.diff(lines.offsets))
            doc_lengths = np.bincount(doc_indices, lines.lengths, num_docs)
            weighted_sums = np.bincount(
                doc_indices, line_scores * lines.lengths, num_docs
            )
            yield pa.array(weighted_sums / np.maximum(doc_lengths, 1), pa.float64())

    return with_evaluated(
        docs, "score", F.arrow_udf(score_batches, "double")(valid_text_col(text_column))
    )


def score_lines(
    docs: DataFrame, model: ChainModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``line_scores``: for each line with words, the probability that it is good."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines, line_scores in _predict_line_scores(batches, model):
            yield to_list_array(line_scores, lines.offsets)

    scores_col = F.arrow_udf(score_batches, "array<double>")(
        valid_text_col(text_column)
    )
    return with_evaluated(docs, "line_scores", scores_col)


def _measure_batches(batches: Iterator[pa.Array]) -> Iterator[LineMeasures]:
    return (
        measure_lines(texts[rows]) for texts in batches for rows in text_slices(texts)
    )


def _flat_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lines in _measure_batches(batches):
        yield to_list_array(lines.measures.ravel(), lines.offsets * len(MEASURES))


def _predict_line_scores(
    batches: Iterator[pa.Array], model: ChainModel
) -> Iterator[tuple[LineMeasures, np.ndarray]]:
    for lines in _measure_batches(batches):
        yield lines, model.marginals(
            chain_features(lines.measures, lines.offsets), lines.offsets
        )
