"""Hash prefilter that drops text with only unique word windows before the suffix tree stage.

The suffix tree stage shuffles a full window of words per suffix; the prefilter shuffles only a
short hash. A window with a unique hash is guaranteed to be unique. All other windows are kept as
candidates, and the suffix trees check whether they are true duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import is_repeated, concat_ranges, run_start_mask, splitmix64
from feedloom.llm.batches import coalesce_batches, packed, text_chunks, unpack_records
from feedloom.llm.words import Words, sequence_hashes
from feedloom.workspace import ScratchTables

TEXT_BYTES_PER_BUCKET = 8 * 1024**2

# Each task buffers this many windows per bucket before emitting, which limits the bucket count.
WINDOWS_PER_ROW = 32
MAX_BUCKETS = 2**18

# Longer spans are split into overlapping passages so no task holds all suffixes of a huge text.
WINDOWS_PER_PASSAGE = 20_000

# Window position: document id, a hash distinguishing texts with the same id, and first word index.
POSITION_COLUMNS = ["doc_id", "variant", "start"]
PACKED_POSITIONS_SCHEMA = (
    "bucket long, doc_id array<long>, variant array<long>, start array<int>"
)


def bucket_count(texts: DataFrame) -> int:
    """Return the number of hash buckets for the windows, based on the total text size."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(total_bytes // TEXT_BYTES_PER_BUCKET + 1, MAX_BUCKETS)


def find_shared_passages(
    texts: DataFrame, window_size: int, num_buckets: int, scratch: ScratchTables
) -> DataFrame:
    """Return passages (doc_id, variant, start, text) whose windows are all duplicate candidates."""

    def pack_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in coalesce_batches(
            _hash_windows(batches, window_size, num_buckets),
            WINDOWS_PER_ROW * num_buckets,
        ):
            yield packed(records.drop_columns("bucket"), records["bucket"].to_numpy())

    # Salts depend on chunk contents, so sort to give a recomputed task the same chunk boundaries.
    hashed_df = texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        pack_hashes,
        "bucket long, doc_id array<long>, start array<int>, hash array<int>",
    )
    positions = hashed_df.groupBy("bucket").applyInArrow(
        lambda rows: _find_hash_collisions(rows, num_buckets), PACKED_POSITIONS_SCHEMA
    )
    runs = scratch.store(collect_runs_by_document(positions).drop("variant"), "runs")
    return texts.join(runs.hint("shuffle_hash"), "doc_id").mapInArrow(
        lambda batches: _extract_passages(batches, window_size),
        "doc_id long, variant long, start int, text binary",
    )


def window_positions(words: Words, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's row index and the index of its first word within the chunk."""
    counts = np.maximum(words.counts - window_size + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        words.first[:-1], counts
    )


def pack_positions_by_document(
    positions: pa.RecordBatch, num_buckets: int
) -> pa.RecordBatch:
    """Pack window positions into buckets, hash-partitioned by document id and variant."""
    doc_hashes = splitmix64(positions["doc_id"].to_numpy().view(np.uint64))
    doc_hashes += positions["variant"].to_numpy().view(np.uint64)
    return packed(
        positions.select(POSITION_COLUMNS), doc_hashes % np.uint64(num_buckets)
    )


def collect_runs_by_document(positions: DataFrame) -> DataFrame:
    """Merge consecutive packed positions into ``runs`` of (first, last) per doc_id and variant."""
    runs = positions.groupBy("bucket").applyInArrow(
        _merge_runs, "doc_id long, variant long, first int, last int"
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("first", "last")))
    return runs.groupBy("doc_id", "variant").agg(sorted_runs.alias("runs"))


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window_size: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = Words.of(chunk["text"])
        row_idx, first_word = window_positions(words, window_size)
        hashes = sequence_hashes(words.hashes(), window_size)[first_word]
        # Salt hashes that repeat within the chunk, and emit one unsalted representative of each.
        # This avoids bucket skew when a passage appears in, say, a third of all documents.
        doc_ids = chunk["doc_id"].to_numpy()
        duplicate_idx = np.flatnonzero(is_repeated(hashes))
        unsalted, representatives = np.unique(hashes[duplicate_idx], return_index=True)
        hashes[duplicate_idx] = splitmix64(
            hashes[duplicate_idx] + splitmix64(doc_ids.view(np.uint64)).sum() + 1
        )
        output_idx = np.concatenate(
            [np.arange(len(hashes)), duplicate_idx[representatives]]
        )
        hashes = np.concatenate([hashes, unsalted])
        records = {
            "doc_id": doc_ids[row_idx[output_idx]],
            "start": (first_word - words.first[row_idx]).astype(np.int32)[output_idx],
            "hash": (hashes >> np.uint64(32)).astype(np.int32),
            "bucket": hashes.astype(np.uint32) % np.uint32(num_buckets),
        }
        yield pa.record_batch(records)


def _find_hash_collisions(rows: pa.Table, num_buckets: int) -> pa.Table:
    windows = unpack_records(rows)
    candidates = windows.filter(is_repeated(windows["hash"].to_numpy()))
    positions = candidates.append_column(
        "variant", pa.array(np.zeros(len(candidates), np.int64))
    )
    return pa.table(pack_positions_by_document(positions, num_buckets))


def _merge_runs(rows: pa.Table) -> pa.Table:
    positions = unpack_records(rows)
    doc_id, variant, start = (positions[name].to_numpy() for name in POSITION_COLUMNS)
    order = np.lexsort((start, variant, doc_id))
    doc_id = doc_id[order]
    variant = variant[order]
    start = start[order]
    is_run_start = run_start_mask(doc_id, variant) | (np.diff(start, prepend=0) > 1)
    is_run_end = np.roll(is_run_start, -1)
    run_keys = {"doc_id": doc_id[is_run_start], "variant": variant[is_run_start]}
    return pa.table(
        {**run_keys, "first": start[is_run_start], "last": start[is_run_end]}
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = Words.of(chunk["text"])
        runs = chunk["runs"].flatten()
        row_idx = np.repeat(
            np.arange(len(chunk)), chunk["runs"].value_lengths().to_numpy()
        )
        start = runs.field("first").to_numpy()
        # Clamp to the text length: runs are keyed by id, and texts sharing one can vary in length.
        end = np.minimum(
            runs.field("last").to_numpy() + window_size, words.counts[row_idx]
        )
        passage_counts = np.maximum(
            (end - window_size - start) // WINDOWS_PER_PASSAGE + 1, 0
        )
        row_idx, start, end = (
            np.repeat(column, passage_counts) for column in (row_idx, start, end)
        )
        start += concat_ranges(0, passage_counts) * WINDOWS_PER_PASSAGE
        end = np.minimum(end, start + WINDOWS_PER_PASSAGE + window_size - 1)
        text = words.excerpts(
            words.first[row_idx] + start, words.first[row_idx] + end - 1
        )
        passages = chunk.select(["doc_id", "variant"]).take(row_idx)
        yield passages.append_column("start", pa.array(start)).append_column(
            "text", text
        )
