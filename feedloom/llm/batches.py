"""Split, coalesce and pack Arrow batches to keep task memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import counts_to_offsets, run_start_mask

# Intermediate arrays use about 20 times as much memory as the input text.
CHUNK_BYTES = 2 * 1024**2


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with about ``chunk_bytes`` of text each, never splitting a value."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // chunk_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last reach ``min_size``."""
    buffered, buffered_size = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= min_size:
            yield pa.concat_batches(buffered)
            buffered, buffered_size = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def packed(records: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row of list columns per ``bucket``, which is cheaper to shuffle."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, records = buckets[order].astype(np.int64), records.take(order)
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(bucket_starts, len(order))
    lists = {
        name: to_list_array(records[name], offsets) for name in records.column_names
    }
    return pa.record_batch({"bucket": buckets[bucket_starts], **lists})


def unpack_records(packed_rows: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Flatten the output of ``packed`` back to one row per record."""
    lists = pa.table(packed_rows).drop_columns("bucket")
    return pa.record_batch(
        {name: lists[name].combine_chunks().flatten() for name in lists.column_names}
    )


def compress_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compress each packed ``text`` list into one zstd blob, storing byte lengths in ``sizes``.

    Spark's default shuffle codec has no entropy coder, so it compresses non-repetitive text poorly.
    """
    texts = batch["text"].flatten()
    list_offsets = counts_to_offsets(batch["text"].value_lengths().to_numpy())
    data, byte_offsets = to_byte_buffer(texts.fill_null(b""))
    chunks = (
        data[start:stop]
        for start, stop in pairwise(byte_offsets[list_offsets].tolist())
    )
    blobs = pa.array(
        [pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks], pa.binary()
    )
    sizes = to_list_array(pc.binary_length(texts), list_offsets)
    return (
        batch.drop_columns("text")
        .append_column("sizes", sizes)
        .append_column("text", blobs)
    )


def decompress_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Restore the ``text`` lists compressed by ``compress_text``."""
    sizes = batch["sizes"].flatten()
    list_offsets = counts_to_offsets(batch["sizes"].value_lengths().to_numpy())
    byte_offsets = counts_to_offsets(sizes.fill_null(0).to_numpy())
    blobs = zip(batch["text"].to_pylist(), np.diff(byte_offsets[list_offsets]).tolist())
    data = b"".join(
        pa.decompress(blob, size, "zstd", asbytes=True) for blob, size in blobs
    )
    texts = to_binary_array(np.frombuffer(data, np.uint8), byte_offsets).cast(
        pa.binary()
    )
    lists = to_list_array(pc.if_else(sizes.is_valid(), texts, None), list_offsets)
    return batch.drop_columns(["sizes", "text"]).append_column("text", lists)
