"""Write a corpus as packed token matrices that a trainer can load with ``numpy.load``.

Each task tokenizes its own documents, buffers enough pieces for a shard and packs them with
best-fit decreasing, using a segment tree to find the best-fitting sequence (Ding et al., 2024).
Token ids are never shuffled. A shard is one ``.npz`` file containing these arrays:

``input_ids``     shape (sequences, capacity); uint16 if the vocabulary fits, otherwise uint32
``position_ids``  same shape; restarts at 0 for each segment and is 0 in the padding
``cu_seqlens``    cumulative segment lengths in row-major order, starting at 0, excluding padding
``row_segments``  index of each sequence's first segment, followed by the total segment count
``doc_ids``, ``has_doc_id``, ``pieces``  source document and piece index of each segment
"""

import io
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from orelens.llm import output_files
from orelens.llm.tasks import Batches, select_id_and_text, map_batches, sizes_to_offsets
from orelens.llm.tokens import (
    TOKEN_ID_DTYPE,
    Pieces,
    broadcast_tokenizer,
    stream_pieces,
)

MANIFEST_SCHEMA = "file string, sequences long, segments long, tokens long"
SEQUENCE_SCHEMA = (
    "file string, row int, doc_ids array<long>, pieces array<int>, cu_seqlens array<int>,"
    " position_resets array<int>, ids binary"
)


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    tokens_per_shard: int = 4_000_000,
) -> DataFrame:
    """Tokenize documents into shards of about ``tokens_per_shard`` and return the manifest.

    Reads the ``doc_id`` and ``text`` columns. Each document is terminated with ``eos_id``, which
    is also the padding token. Only documents longer than ``capacity`` are split, and concatenating
    their pieces in order restores every token id.

    Null or empty text produces a segment containing only ``eos_id``. Every row is written,
    including duplicates and rows with a null id, and equal-length pieces are packed in input
    order. Other columns are ignored. Empty input produces an empty manifest and no shards.
    """
    spark = documents.sparkSession
    output_dir = output_files.qualified(spark, output_dir)
    definition = broadcast_tokenizer(spark, tokenizer_file)
    max_token_id = max(
        eos_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )

    def write_partition(batches: Batches) -> Iterator[list]:
        piece_batches = stream_pieces(batches, definition.value, capacity, eos_id)
        for shard_index, pieces in enumerate(
            _batch_into_shards(piece_batches, tokens_per_shard)
        ):
            arrays = _build_shard_arrays(
                pieces, capacity, eos_id, _smallest_uint_dtype(max_token_id)
            )
            name = output_files.publish(
                output_dir, shard_index, ".npz", _serialize_npz(arrays)
            )
            yield [
                [name],
                [len(arrays["input_ids"])],
                [len(pieces.length)],
                [len(pieces.ids)],
            ]

    return output_files.commit(
        map_batches(select_id_and_text(documents), write_partition, MANIFEST_SCHEMA),
        output_dir,
    )


def read_token_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per packed sequence, with ``ids`` as unpadded little-endian uint32 values.

    ``cu_seqlens`` is relative to the start of the sequence, and ``position_resets`` lists the
    indices where the stored position ids are 0.
    """
    return output_files.read_files(spark, input_dir, _sequences, SEQUENCE_SCHEMA)


class CapacityTree:
    """Segment tree that indexes open sequences by free space for logarithmic-time lookups.

    Leaf r stores r if some sequence has exactly that much free space, and each internal node
    stores the maximum of its two children.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._sequences = defaultdict(list)

    def add(self, sequence: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting sequence and its free space, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        sequence = self._sequences[free_space].pop()
        if not self._sequences[free_space]:
            self._set_leaf(free_space, 0)
        return sequence, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def place_segments(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's row and start column under best-fit decreasing bin packing."""
    tree = CapacityTree(capacity)
    rows = np.empty_like(lengths)
    columns = np.empty_like(lengths)
    num_rows = 0
    for segment in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[segment])
        row, free_space = tree.take_tightest(length) or (num_rows, capacity)
        num_rows = max(num_rows, row + 1)
        rows[segment], columns[segment] = row, capacity - free_space
        tree.add(row, free_space - length)
    return rows, columns


def _batch_into_shards(
    piece_batches: Iterator[Pieces], tokens_per_shard: int
) -> Iterator[Pieces]:
    buffer: list[Pieces] = []

    def flush() -> Pieces:
        doc_ids, *other_fields = zip(*buffer)
        buffer.clear()
        return Pieces(pa.concat_arrays(doc_ids), *map(np.concatenate, other_fields))

    for pieces in piece_batches:
        buffer.append(pieces)
        if sum(len(batch.ids) for batch in buffer) >= tokens_per_shard:
            yield flush()
    if buffer:
        yield flush()


def _build_shard_arrays(
    pieces: Pieces, capacity: int, pad_id: int, id_dtype: np.dtype
) -> dict[str, np.ndarray]:
    rows, columns = place_segments(pieces.length, capacity)
    input_ids = np.full((rows.max() + 1, capacity), pad_id, id_dtype)
    position_ids = np.zeros(input_ids.shape, _smallest_uint_dtype(capacity - 1))
    positions = np.arange(capacity, dtype=position_ids.dtype)
    for row, column, start, length in zip(
        rows, columns, sizes_to_offsets(pieces.length), pieces.length
    ):
        input_ids[row, column : column + length] = pieces.ids[start : start + length]
        position_ids[row, column : column + length] = positions[:length]
    order = np.lexsort((columns, rows))
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "cu_seqlens": sizes_to_offsets(pieces.length[order]),
        "row_segments": sizes_to_offsets(np.bincount(rows)),
        "doc_ids": pieces.doc_id.fill_null(0).to_numpy()[order],
        "has_doc_id": pieces.doc_id.is_valid().to_numpy(zero_copy_only=False)[order],
        "pieces": pieces.piece[order],
    }


def _smallest_uint_dtype(max_value: int) -> np.dtype:
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


def _serialize_npz(arrays: dict[str, np.ndarray]) -> memoryview:
    """Serialize arrays in ``.npz`` format.

    Only ``position_ids`` is compressed: it compresses well, and the rest load faster uncompressed.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, values in arrays.items():
            member = io.BytesIO()
            np.save(member, values)
            compression = (
                zipfile.ZIP_DEFLATED if name == "position_ids" else zipfile.ZIP_STORED
            )
            archive.writestr(
                zipfile.ZipInfo(f"{name}.npy"), member.getbuffer(), compression, 1
            )
    return buffer.getbuffer()


def _sequences(name: str, stream: pa.NativeFile) -> Iterator[tuple]:
    shard = dict(np.load(stream))
    doc_ids = np.where(shard["has_doc_id"], shard["doc_ids"], None).tolist()
    for row, (start, end) in enumerate(pairwise(shard["row_segments"])):
        cu_seqlens = shard["cu_seqlens"][start : end + 1] - shard["cu_seqlens"][start]
        resets = np.flatnonzero(shard["position_ids"][row, : cu_seqlens[-1]] == 0)
        ids = shard["input_ids"][row, : cu_seqlens[-1]].astype(TOKEN_ID_DTYPE).tobytes()
        pieces = shard["pieces"][start:end].tolist()
        yield name, row, doc_ids[
            start:end
        ], pieces, cu_seqlens.tolist(), resets.tolist(), ids
