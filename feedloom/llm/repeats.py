"""Passage deduplication using prefix-partitioned, word-level suffix trees.

Following Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011), frequent prefixes are extended until the suffixes of each prefix fit in memory. The
prefixes are then partitioned into groups, and each group builds its own subtrees. An internal node
at least as deep as the window is a repeat, and all its leaves except the earliest are duplicates.
Consecutive duplicates are merged into maximal repeated spans. The trees compare actual words, so a
hash collision cannot cause text to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import run_start_mask
from feedloom.llm.batches import (
    coalesce_batches,
    packed,
    text_chunks,
    text_slices,
    unpack_records,
    compress_text,
    decompress_text,
)
from feedloom.llm.columns import quoted_col, row_struct, valid_text_col, with_evaluated
from feedloom.llm.shared_passages import (
    PACKED_POSITIONS_SCHEMA,
    POSITION_COLUMNS,
    bucket_count,
    pack_positions_by_document,
    collect_runs_by_document,
    find_shared_passages,
    window_positions,
)
from feedloom.llm.suffix_tree import PrefixPartitioning, duplicate_suffix_mask
from feedloom.llm.words import Words, sequence_hashes, factorize_words
from feedloom.workspace import ScratchTables, materialize

# Maximum number of skewed prefixes per prefix length, which bounds the data sent to every task.
MAX_SKEWED_PREFIXES = 2**20

RESOLVED_SUFFIXES_PER_ROW = 1_024

CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    leaves_per_group: int = 32_768,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Corpus order is by document id, then position in the document. Windows are matched against the
    original input, and words are compared exactly. The text column is replaced, preserving the
    whitespace between remaining words. ``n_words``, ``n_removed`` and ``removed`` (spans as start
    and end word offsets) are added or replaced; other columns pass through.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with a null
    id are excluded from matching and left unchanged. Duplicate rows count as one document and get
    the same result; different texts with the same id are ordered by hash. Empty input produces
    empty output.
    """
    if window < 1 or leaves_per_group < 1:
        raise ValueError("the window and the leaves per group must be at least 1")
    texts = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(quoted_col(text_column)).alias("variant"),
        valid_text_col(text_column).alias("text"),
    )
    # The runs are much smaller than the texts, so use a hash join to avoid sorting the texts.
    runs = _find_duplicate_windows(texts.dropna(), window, leaves_per_group).hint(
        "shuffle_hash"
    )

    docs_with_runs = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(quoted_col(text_column)).alias("variant"),
        row_struct(docs, without=("n_words", "n_removed", "removed")).alias("row"),
    ).join(runs, ["doc_id", "variant"], "left")
    clean_udf = F.arrow_udf(
        lambda batch, batch_runs: _remove_runs(batch, batch_runs, window),
        CLEANED_SCHEMA,
    )
    cleaned = with_evaluated(
        docs_with_runs,
        "new",
        clean_udf(F.make_valid_utf8(F.col("row")[text_column]), "runs"),
    )
    row = F.col("row").withField(f"`{text_column}`", F.col("new.text"))
    cleaned = cleaned.withColumn("row", row)
    return cleaned.select("row.*", "new.n_words", "new.n_removed", "new.removed")


def partition_by_prefix(
    passages: DataFrame, window: int, leaves_per_group: int
) -> PrefixPartitioning:
    """Build a partitioning by counting suffixes per prefix and extending the skewed prefixes.

    Their length is doubled until no prefix is skewed or it reaches ``window``.
    """
    partitioning = PrefixPartitioning()
    skew_threshold = None
    while True:
        with ScratchTables() as scratch:
            counts = scratch.store(
                _prefix_counts(passages, partitioning, window), "prefixes"
            )
            if skew_threshold is None:
                total_leaves = counts.agg(F.sum("leaves")).first()[0] or 0
                skew_threshold = max(
                    leaves_per_group // 2, total_leaves // MAX_SKEWED_PREFIXES
                )
                partitioning = replace(
                    partitioning, groups=total_leaves // leaves_per_group + 1
                )
            skewed_prefixes = (
                counts.filter(F.col("leaves") > skew_threshold)
                .toArrow()["prefix"]
                .to_numpy()
            )
        prefix_length = partitioning.lengths[-1]
        if not len(skewed_prefixes) or prefix_length == window:
            return partitioning
        partitioning = partitioning.extended(
            skewed_prefixes, min(2 * prefix_length, window)
        )


def _find_duplicate_windows(
    texts: DataFrame, window: int, leaves_per_group: int
) -> DataFrame:
    num_buckets = bucket_count(texts)
    with ScratchTables() as scratch:
        # Co-locate identical passages so most duplicates are resolved before the suffix shuffle.
        shared = find_shared_passages(texts, window, num_buckets, scratch)
        rebalanced = shared.withColumn("kin", F.xxhash64("text")).hint(
            "rebalance", "kin"
        )
        passages = scratch.store(
            rebalanced.sortWithinPartitions("kin").drop("kin"), "passages"
        )
        partitioning = partition_by_prefix(passages, window, leaves_per_group)

        def find_group_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for duplicates in _build_subtrees(batches, window, leaves_per_group):
                yield pack_positions_by_document(duplicates, num_buckets)

        suffixes = passages.mapInArrow(
            lambda batches: _partition_suffixes(batches, partitioning, window),
            f"{PACKED_POSITIONS_SCHEMA}, sizes array<int>, text binary",
        )
        duplicates = suffixes.groupBy("bucket").applyInArrow(
            find_group_duplicates, PACKED_POSITIONS_SCHEMA
        )
        return materialize(collect_runs_by_document(duplicates), "repeats")


def _prefix_counts(
    passages: DataFrame, partitioning: PrefixPartitioning, window: int
) -> DataFrame:
    """Count the suffixes that will be shuffled for each of the longest prefixes."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"])
            hashes, (_, leaves) = words.hashes(), window_positions(words, window)
            _, unique_indices = np.unique(
                sequence_hashes(hashes, window)[leaves], return_index=True
            )
            prefixes, longest = partitioning.prefixes(hashes, leaves[unique_indices])
            chunk_counts = np.unique(prefixes[longest], return_counts=True)
            yield pa.record_batch(list(chunk_counts), names=["prefix", "leaves"])

    counts = passages.select("text").mapInArrow(
        count_prefixes, "prefix long, leaves long"
    )
    return counts.groupBy("prefix").agg(F.sum("leaves").alias("leaves"))


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], partitioning: PrefixPartitioning, window: int
) -> Iterator[pa.RecordBatch]:
    """Assign each suffix, truncated to ``window`` words, to the group of its prefix.

    A local suffix tree resolves duplicates within each chunk. These are shuffled without their text
    to an arbitrary group, so even the most frequent window adds only one leaf per chunk to its group.
    """
    for chunk in text_chunks(batches):
        chunk = _sort_and_deduplicate(chunk)
        words = Words.of(chunk["text"])
        row_indices, leaves = window_positions(words, window)
        is_resolved = duplicate_suffix_mask(factorize_words([words]), leaves, window)
        unresolved = leaves[~is_resolved]
        groups = (
            np.cumsum(is_resolved) // RESOLVED_SUFFIXES_PER_ROW
            + chunk["doc_id"].to_numpy().sum()
        )
        groups[~is_resolved] = partitioning.prefixes(words.hashes(), unresolved)[0]
        start = chunk["start"].to_numpy()[row_indices] + (
            leaves - words.first[row_indices]
        ).astype(np.int32)
        excerpt_indices = pa.array(np.cumsum(~is_resolved) - 1, mask=is_resolved)
        suffixes = (
            chunk.select(["doc_id", "variant"])
            .take(row_indices)
            .append_column("start", pa.array(start))
            .append_column(
                "text",
                words.excerpts(unresolved, unresolved + window - 1).take(
                    excerpt_indices
                ),
            )
        )
        yield compress_text(packed(suffixes, groups % partitioning.groups))


def _build_subtrees(
    batches: Iterator[pa.RecordBatch], window: int, leaves_per_group: int
) -> Iterator[pa.RecordBatch]:
    """Yield one group's duplicate leaves, retaining only the earliest occurrences across batches."""
    earliest_leaves: list[pa.RecordBatch] = []

    def estimate_batch_size(suffixes: pa.RecordBatch) -> int:
        return len(suffixes) - suffixes["text"].null_count + len(suffixes) // 16

    unpacked_batches = (
        unpack_records(decompress_text(rows)) for rows in text_chunks(batches)
    )
    for suffixes in coalesce_batches(
        unpacked_batches, 2 * leaves_per_group, estimate_batch_size
    ):
        yield suffixes.filter(suffixes["text"].is_null())
        leaves = _sort_and_deduplicate(
            pa.concat_batches([*earliest_leaves, suffixes.drop_null()])
        )
        symbols = factorize_words(
            Words.of(chunk["text"]) for chunk in text_chunks([leaves])
        )
        is_duplicate = duplicate_suffix_mask(
            symbols, np.arange(len(leaves)) * window, window
        )
        yield leaves.filter(is_duplicate)
        earliest_leaves = [leaves.filter(~is_duplicate)]


def _sort_and_deduplicate(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort rows in corpus order and keep one row per position."""
    sort_keys = [batch[name].to_numpy() for name in POSITION_COLUMNS]
    order = np.lexsort(sort_keys[::-1])
    return batch.take(order[run_start_mask(*(column[order] for column in sort_keys))])


def _remove_runs(texts: pa.Array, runs: pa.Array, window: int) -> pa.Array:
    cleaned = []
    for rows in text_slices(texts):
        words = Words.of(texts[rows])
        for row, (text, doc_runs) in enumerate(
            zip(texts[rows].to_pylist(), runs[rows].to_pylist())
        ):
            spans = _covered_spans(doc_runs or [], window)
            cleaned.append(
                {
                    "text": _remove_word_spans(words, row, spans) if spans else text,
                    "n_words": words.first[row + 1] - words.first[row],
                    "n_removed": sum(span["end"] - span["start"] for span in spans),
                    "removed": spans,
                }
            )
    spans = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": spans,
    }
    return pa.array(cleaned, pa.struct(fields))


def _covered_spans(runs: list[dict[str, int]], window: int) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for run in runs:
        if not spans or spans[-1]["end"] < run["first"]:
            spans.append({"start": run["first"]})
        spans[-1]["end"] = run["last"] + window
    return spans


def _remove_word_spans(words: Words, row: int, spans: list[dict[str, int]]) -> str:
    """Return a row's text with the given word spans and their trailing whitespace removed."""
    starts = words.starts[words.first[row] : words.first[row + 1]]
    boundaries = [*starts.tolist(), words.text_starts[row + 1] - 1]
    segment_starts = [
        words.text_starts[row],
        *(boundaries[span["end"]] for span in spans),
    ]
    segment_ends = [*(boundaries[span["start"]] for span in spans), boundaries[-1]]
    return b"".join(
        words.data[start:end] for start, end in zip(segment_starts, segment_ends)
    ).decode()
