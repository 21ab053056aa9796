"""Round-trip tests for token shards, read back with both NumPy and the Spark reader."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from orelens.llm.queries import BYTE_VOCABULARY, END_OF_TEXT, written_sequences
from orelens.llm.token_shards import (
    place_segments,
    read_token_shards,
    write_token_shards,
)
from orelens.llm.tokens import vocabulary_file
from tests.llm.corpus import create_documents_df, generate_text
from tests.llm.test_packing import reference_token_chunks


def read_shard_segments(shard_dir, pad_id):
    """Yield each segment as a training job would read it, validating position IDs and padding."""
    for file in shard_dir.glob("*.npz"):
        shard = dict(np.load(file))
        for row, ids in enumerate(shard["input_ids"]):
            offset = 0
            for segment in range(*shard["row_segments"][row : row + 2]):
                length = shard["cu_seqlens"][segment + 1] - shard["cu_seqlens"][segment]
                span = slice(offset, offset + length)
                assert np.array_equal(
                    shard["position_ids"][row, span], np.arange(length)
                )
                doc_id = (
                    shard["doc_ids"][segment] if shard["has_doc_id"][segment] else None
                )
                yield doc_id, shard["pieces"][segment], ids[span].astype(
                    "<u4"
                ).tobytes()
                offset += length
            assert (ids[offset:] == pad_id).all()


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_segment_tree_selects_best_fit_sequence(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    rows, offsets = place_segments(lengths, capacity)
    free_space = {}
    for segment in np.argsort(-lengths, kind="stable"):
        best_fit = min(
            free
            for free in (*free_space.values(), capacity)
            if free >= lengths[segment]
        )
        assert (
            free_space.get(rows[segment], capacity)
            == best_fit
            == capacity - offsets[segment]
        )
        free_space[rows[segment]] = best_fit - lengths[segment]


def test_written_token_ids_decode_to_original_texts(spark, small_corpus, tmp_path):
    sequences = written_sequences(spark, small_corpus, str(tmp_path)).toPandas()
    segments = pd.DataFrame(
        read_shard_segments(tmp_path, END_OF_TEXT), columns=["doc_id", "piece", "ids"]
    )
    ids = segments.sort_values("piece").groupby("doc_id").ids.agg(b"".join)
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_VOCABULARY))
    decoded = ids.map(
        lambda buffer: tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1].tolist())
    )
    documents = pd.read_parquet(f"{small_corpus}/documents.parquet")
    assert decoded.to_dict() == dict(zip(documents.doc_id, documents.text))
    assert (
        sequences.n_tokens.sum()
        == ids.map(len).sum() / 4
        >= 0.98 * 2048 * len(sequences)
    )
    for row in sequences.itertuples():
        assert list(row.position_resets) == list(row.cu_seqlens[:-1])


def test_edge_case_documents_round_trip(spark, tmp_path, word_vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (4, "a " * 31),
        (5, "a " * 32),
        (5, "a " * 32),
    ]
    rows.append((-6, generate_text(random.Random(0), 30_000)))
    shard_dir = tmp_path / "odd name 100%"
    docs_df = create_documents_df(spark, rows, "file", "ids")
    manifest = write_token_shards(
        docs_df, str(shard_dir), word_vocabulary, 0, capacity=32
    ).toPandas()
    expected = Counter(
        (c[0], c[1], c[4]) for c in reference_token_chunks(rows, word_vocabulary, 32)
    )
    assert Counter(read_shard_segments(shard_dir, pad_id=0)) == expected
    assert manifest.segments.sum() == expected.total()

    (shard_dir / "left-by-a-lost-executor.npz").write_bytes(b"")
    assert expected == Counter(
        (doc_id, chunk_index, row.ids[4 * start : 4 * end])
        for row in read_token_shards(spark, str(shard_dir)).collect()
        for doc_id, chunk_index, (start, end) in zip(
            row.doc_ids, row.pieces, pairwise(row.cu_seqlens)
        )
    )


def test_writes_are_deterministic_and_large_token_ids_use_32_bits(
    spark, tmp_path, word_vocabulary
):
    docs_df = create_documents_df(spark, [(1, "the same text")])
    first_manifest, second_manifest = (
        write_token_shards(
            docs_df, str(tmp_path / name), word_vocabulary, 70_000
        ).collect()
        for name in "ab"
    )
    assert first_manifest == second_manifest
    assert (
        np.load(tmp_path / "a" / first_manifest[0].file)["input_ids"][0, -1] == 70_000
    )


def test_empty_input_writes_no_shards_and_existing_output_raises(
    spark, tmp_path, word_vocabulary
):
    assert write_token_shards(
        create_documents_df(spark, []), str(tmp_path), word_vocabulary, 0
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(
            create_documents_df(spark, [(1, "a")]), str(tmp_path), word_vocabulary, 0
        )
