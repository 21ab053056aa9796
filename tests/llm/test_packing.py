"""Test tokenization, chunking and packing against the reference tokenizer and exhaustive search."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from orelens.llm import packing
from orelens.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, packing_layout
from orelens.llm.tokens import ChunkEncoder, tokenize_into_pieces, vocabulary_file
from tests.llm.corpus import create_documents_df, generate_text, table


def reference_token_chunks(rows, vocabulary_path, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def find_min_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {tuple(sorted((*loads, first)))}
    for i, load in enumerate(loads):
        if load + first <= capacity:
            candidates.add(tuple(sorted((*loads[:i], load + first, *loads[i + 1 :]))))
    return min(
        find_min_sequence_count(rest, capacity, candidate) for candidate in candidates
    )


def assert_valid_packing(layout: pd.DataFrame, capacity):
    layout = layout.sort_values("offset")
    end_offsets = layout.groupby("sequence_id").length.cumsum()
    assert (end_offsets == layout.offset + layout.length).all()
    assert end_offsets.max() <= capacity
    for _, partition in layout.groupby("partition"):
        assert set(partition.partition_sequences) == {partition.sequence_id.nunique()}
        assert set(partition.lower_bound) == {
            packing.lower_bound(partition.length, capacity)
        }


def assert_encoding_matches_tokenizer(tokenizer, texts):
    ids, offsets = ChunkEncoder(tokenizer.to_str()).encode(
        pa.array(["skipped", *texts])[1:]
    )
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert (
            token_ids.tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), text


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(0)
    fragments = [
        *"ab Z\n\t\r.,;:'!#-/19<>|",
        "  ",
        "'s",
        "'ll",
        "é",
        "e\u0301",
        "\u0338",
        *"İΣ東😀",
    ]
    fragments += ["\u00a0", "\u2003", "\u3000", "\x85", "\x1c", "\x00", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3_000)
    ]
    tokenizer = Tokenizer.from_str(
        Path(vocabulary_file(vocabulary)).read_text(encoding="utf-8")
    )
    assert_encoding_matches_tokenizer(tokenizer, [None, *texts, "a \ufdd0 b"])
    assert_encoding_matches_tokenizer(tokenizer, [None, "", "a"])


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsafe():
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_VOCABULARY))
    tokenizer.normalizer = normalizers.Prepend("#")
    assert_encoding_matches_tokenizer(tokenizer, ["one two. three", "", "four"])


def test_edge_case_documents_are_chunked_without_loss(spark, word_vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (4, "a " * 15),
        (5, "a " * 16),
        (5, "a " * 16),
    ]
    rows.append((6, generate_text(random.Random(0), 50_000)))
    chunks_df = tokenize_into_pieces(
        create_documents_df(spark, rows, "length", "ids"), word_vocabulary, capacity=16
    )
    assert Counter(chunks_df.collect()) == Counter(
        reference_token_chunks(rows, word_vocabulary, 16)
    )
    assert packing.pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, []), word_vocabulary)
    ).isEmpty()


def test_layout_packs_all_chunks_with_near_optimal_sequence_count(
    spark, medium_corpus, word_vocabulary
):
    rows = pd.read_parquet(f"{medium_corpus}/documents.parquet")[
        ["doc_id", "text"]
    ].values
    layout = packing_layout(spark, medium_corpus).toPandas()
    expected = [
        (*c[:4], zlib.crc32(c[4]))
        for c in reference_token_chunks(rows, word_vocabulary, 2048)
    ]
    assert sorted(map(tuple, layout.values[:, :5].tolist())) == sorted(expected)
    assert_valid_packing(layout, 2048)
    assert layout.sequence_id.nunique() <= 1.005 * layout.length.sum() / 2048 + 1


def test_lower_bound_is_valid_and_often_tighter_than_volume_bound():
    rng = random.Random(1)
    num_tighter = 0
    for _ in range(300):
        capacity = rng.randint(1, 30)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 7))]
        packed = packing.best_fit_decreasing(zip(lengths, range(7)), capacity)
        bound = packing.lower_bound(lengths, capacity)
        optimum = find_min_sequence_count(lengths, capacity)
        assert sum(lengths) / capacity <= bound <= optimum <= len(packed)
        num_tighter += bound > -(-sum(lengths) // capacity)
    assert num_tighter > 10
    assert packing.lower_bound([34] * 9, 100) == 5


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(2)
    chunks_df = table(
        spark, [(n, rng.randint(20, 45)) for n in range(1_200)], "n int, length int"
    )
    baseline, repacked = (
        packing.pack_pieces(
            chunks_df, 100, partition_size=75, exchanges=exchanges
        ).toPandas()
        for exchanges in (0, 3)
    )
    assert sorted(repacked.n) == list(range(1_200))
    assert_valid_packing(repacked, 100)
    assert repacked.sequence_id.nunique() < baseline.sequence_id.nunique()
    already_optimal = baseline.query("partition_sequences == lower_bound")
    assert len(already_optimal.merge(repacked)) == len(already_optimal)


def test_duplicates_are_spread_across_partitions_and_invalid_lengths_are_unassigned(
    spark,
):
    rows = [(5, "s", "o")] * 400 + [(None, "s", "o"), (0, "s", "o"), (11, "s", "o")]
    chunks_df = table(spark, rows, "length int, serial string, offset string")
    layout = packing.pack_pieces(chunks_df, 10, partition_size=100).toPandas()
    assert set(layout.serial) == {"s"}
    assert layout.sequence_id.isna().sum() == 3
    assert layout.partition.value_counts().max() < 150
    assert_valid_packing(layout.dropna().astype({"length": int}), 10)
