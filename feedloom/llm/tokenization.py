"""Byte-level BPE encoding and decoding, compatible with the tokenizers library."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.arrays import counts_to_offsets
from feedloom.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    text_slices,
)
from feedloom.llm.bpe import PieceEncoder, Vocabulary
from feedloom.llm.columns import quoted_col, valid_text_col, with_evaluated
from feedloom.llm.pieces import character_classes, piece_offsets

ID_BYTES = 4
CHUNK_BYTES = 4 * 1024**2
MAX_CACHE_BYTES = 24 * 1024**2


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add or replace ``token_ids``, as an array or, if ``packed``, little-endian 32-bit integers.

    Special tokens in the text are recognized, but none are added. Texts are never truncated. Null
    and empty texts produce no ids. All rows are kept, including duplicates, other columns pass
    through, and empty input gives empty output.
    """
    encode_udf = F.arrow_udf(
        _make_encoder(docs.sparkSession, vocabulary, packed), _ids_type(packed)
    )
    return with_evaluated(docs, "token_ids", encode_udf(valid_text_col(text_column)))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from token ids in array or packed format.

    Special tokens are kept in the output. Null and unknown ids are skipped, invalid UTF-8 is
    replaced with U+FFFD, and a row with no ids decodes to an empty string.
    """
    decoder = _make_decoder(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in map(_pack_ids, batches):
            yield from (
                decoder(sequences[row_slice])
                for row_slice in text_slices(sequences, CHUNK_BYTES)
            )

    return with_evaluated(
        df, "decoded", F.arrow_udf(decode_batches, "string")(quoted_col(ids_column))
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one UDF, using one Python worker per task instead of two."""
    encoder = _make_encoder(docs.sparkSession, vocabulary, packed)
    decoder = _make_decoder(vocabulary)

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encoder(batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder(_pack_ids(ids))], ["ids", "text"]
            )

    result = F.arrow_udf(round_trip, f"ids {_ids_type(packed)}, text string")(
        valid_text_col(text_column)
    )
    output_cols = {
        "token_ids": F.col("token_ids.ids"),
        "decoded": F.col("token_ids.text"),
    }
    return with_evaluated(docs, "token_ids", result).withColumns(output_cols)


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, packed: bool
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    # The lookup tables are bounded by the vocabulary size, so they are safe to broadcast.
    broadcast_tables = spark.sparkContext.broadcast(vars(PieceEncoder.of(vocabulary)))
    char_classes = character_classes()
    special = vocabulary.special

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _TextEncoder(
            PieceEncoder(**broadcast_tables.value), char_classes, special
        )
        for texts in batches:
            for row_slice in text_slices(texts, CHUNK_BYTES):
                ids, offsets = encoder.encode(texts[row_slice])
                if packed:
                    yield to_binary_array(ids.astype("<u4"), offsets * ID_BYTES).cast(
                        pa.binary()
                    )
                else:
                    yield to_list_array(ids, offsets)

    return encode_batches


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    id_to_token = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def decode_packed(sequences: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(sequences)
        clamped_ids = np.minimum(data.view("<u4"), len(id_to_token) - 1)
        token_bytes, token_offsets = to_byte_buffer(id_to_token.take(clamped_ids))
        texts = to_binary_array(
            token_bytes, token_offsets[offsets // ID_BYTES]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode_packed


def _pack_ids(sequences: pa.Array) -> pa.Array:
    if not pa.types.is_list(sequences.type):
        return sequences.fill_null(b"")
    ids = sequences.flatten().fill_null(-1).to_numpy().astype("<u4")
    counts = pc.list_value_length(sequences).fill_null(0).to_numpy()
    return to_binary_array(ids, counts_to_offsets(counts) * ID_BYTES)


class _TextEncoder:
    """Pre-tokenizes texts into pieces and encodes them, caching the token ids of each piece."""

    def __init__(
        self, encoder: PieceEncoder, char_classes: np.ndarray, special: dict[bytes, int]
    ) -> None:
        self._encoder = encoder
        self._classes = char_classes
        self._special = special
        self._known = _build_piece_dictionary(
            list(special), ([token_id] for token_id in special.values())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = to_byte_buffer(texts)
        boundaries = piece_offsets(data, text_offsets, self._classes, self._special)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        if self._known.nbytes > MAX_CACHE_BYTES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            self._known = self._known[: max(len(self._known) // 2, len(self._special))]
        cache_idx = (
            pc.index_in(unique_pieces, self._known["piece"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_misses = cache_misses[pc.sort_indices(unique_pieces.take(cache_misses))]
        cache_idx[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        pieces = unique_pieces.take(cache_misses).to_numpy(zero_copy_only=False)
        new_entries = _build_piece_dictionary(pieces, self._encoder.encode(pieces))
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["ids"].take(cache_idx)


def _build_piece_dictionary(
    pieces: Iterable[bytes], ids: Iterable[list[int]]
) -> pa.RecordBatch:
    columns = [pa.array(pieces, pa.large_binary()), pa.array(ids, pa.list_(pa.int32()))]
    return pa.record_batch(columns, names=["piece", "ids"])
