"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from orelens.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    sizes_to_offsets,
    text_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_MAX_CACHE_BYTES = 20 << 20
_CHUNKS_PER_CALL = 256
# A Unicode noncharacter reserved for internal use. Text containing it is still encoded correctly.
_SEPARATOR = "\ufdd0"
_PROBE_TEXT = "It's 12.5 km,  or so...\n\nÉté \u00a0 à\tl'eau , 'll x.y,z \u0301 (東京 タワー) end. \n"


class Pieces(NamedTuple):
    """A batch of consecutive document pieces. ``ids`` holds their concatenated token ids."""

    doc_id: pa.Array
    piece: np.ndarray
    length: np.ndarray
    ids: np.ndarray


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file. Its size scales with the vocabulary."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return one row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized and terminated with ``eos_id``. Documents longer than ``capacity``
    are split into pieces of that length plus a remainder. ``ids`` holds little-endian uint32s.

    Null or empty text produces one piece containing only ``eos_id``. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces an empty result.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_partition(batches: Batches) -> Iterator[list]:
        for pieces in stream_pieces(batches, definition.value, capacity, eos_id):
            ids = _build_binary_array(sizes_to_offsets(pieces.length), pieces.ids)
            yield [
                pieces.doc_id,
                pieces.piece,
                pieces.piece * capacity,
                pieces.length,
                ids,
            ]

    return map_batches(select_id_and_text(documents), tokenize_partition, PIECE_SCHEMA)


def stream_pieces(
    batches: Batches, definition: str, capacity: int, eos_id: int
) -> Iterator[Pieces]:
    """Tokenize a task's documents on the executor, yielding pieces one batch slice at a time."""
    encoder = _get_cached_encoder(definition)
    for batch in text_slices(batches):
        ids, offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        )
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        yield Pieces(
            batch["doc_id"].take(doc_indices),
            piece_indices,
            piece_lengths,
            ids_with_eos,
        )


class ChunkEncoder:
    """Tokenizer wrapper that speeds up encoding by caching the token ids of each distinct word.

    Texts are split into chunks where common BPE pre-tokenizers always end a token. If chunking
    changes the encoding of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = _tokenizer(definition)
        self._separating = _tokenizer(definition)
        self._separating.add_special_tokens([_SEPARATOR])
        self._known = self._known_ids = pa.array([], pa.binary())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        self._cuts_words = True
        self._cuts_words = self.encode(pa.array([probe]))[
            0
        ].tobytes() == self._encode_one(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        text_offsets, data = _unpack_binary_array(texts.fill_null("").cast(pa.binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[2:-2] = _token_boundary_mask(data)
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = _build_binary_array(bounds, data).dictionary_encode()
        chunk_offsets, ids = _unpack_binary_array(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        offsets = (
            chunk_offsets[np.searchsorted(bounds, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return ids.view(TOKEN_ID_DTYPE), offsets

    def _look_up(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each distinct chunk, encoding only cache misses."""
        # This argument order builds the hash table on the smaller side.
        matches = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses.slice(i, _CHUNKS_PER_CALL)
            for i in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        cached_chunks = pa.concat_arrays([self._known, misses])
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_each, batches)])
        # Frequent words tend to be cached early, so evict the newest entries.
        is_full = cached_chunks.nbytes + ids.nbytes > _MAX_CACHE_BYTES
        num_retained = len(self._known) * 3 // 4 if is_full else len(cached_chunks)
        self._known, self._known_ids = cached_chunks[:num_retained], ids[:num_retained]
        return ids.take(cache_indices)

    def _encode_each(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each chunk.

        Where possible, chunks are joined with a separator token and encoded in a single call,
        which is much cheaper than one call per chunk.
        """
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        joined = _SEPARATOR.join(texts)
        if not self._cuts_words or joined.count(_SEPARATOR) >= len(texts):
            return pa.array(map(self._encode_one, texts), pa.binary())
        (encoding,) = self._separating.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        is_separator = ids == self._separating.token_to_id(_SEPARATOR)
        end_offsets = np.append(np.flatnonzero(is_separator), len(ids)) - np.arange(
            len(texts)
        )
        return _build_binary_array(np.append(0, end_offsets), ids[~is_separator])

    def _encode_one(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> ChunkEncoder:
    """Return the per-worker encoder, so its word cache is reused across tasks."""
    return ChunkEncoder(definition)


def _tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag each UTF-8 byte in ``data[2:-1]`` that is guaranteed to follow a token boundary."""
    prev2 = slice(0, -3)
    prev = slice(1, -2)
    current = slice(2, -1)
    following = slice(3, None)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_printable = (data > ord(" ")) & (data <= ord("~"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # This range excludes the brackets and pipes used in special tokens.
    is_punct_or_digit = is_printable & (data <= ord(";"))
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    may_start_whitespace = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    starts_non_whitespace = (data > ord(" ")) & ~may_start_whitespace
    return (
        (is_space[current] & starts_non_whitespace[following])
        | (is_printable[prev] & (is_space[current] | is_newline[current]))
        | (is_printable[prev2] & is_newline[prev] & starts_non_whitespace[current])
        | (is_letter[prev] & is_punct_or_digit[current])
    )


def _unpack_binary_array(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of a binary array that has no nulls."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, values.offset * 4)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets.astype(np.int64) - offsets[0], data


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array over ``data``, split at the given element offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
