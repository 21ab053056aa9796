"""Test contamination detection against a reference edit distance, using synthetic items."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from orelens.llm.cgk import WalkHasher, passage_distance
from orelens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from orelens.llm.queries import benchmark_quotations
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for word in text:
        previous, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            substitution_cost = previous[i] + (pattern_word != word)
            column.append(min(substitution_cost, previous[i + 1] + 1, column[-1] + 1))
        min_distance = min(min_distance, column[-1])
    return min_distance


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        pattern, text = (rng.choices(range(4), k=rng.randint(n, 80)) for n in (1, 0))
        assert passage_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_cgk_walks_resynchronize_after_deletion():
    words = np.random.default_rng(0).integers(1, 1 << 64, size=401, dtype=np.uint64)
    embedded = WalkHasher(200, range(50)).embed(words, np.array([0, 1, 201]))
    assert (embedded[..., 0] != embedded[..., 1]).mean() < 0.25
    assert (embedded[..., 0] != embedded[..., 2]).mean() > 0.95


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    rng = random.Random(1)
    items = [generate_text(rng, length) for length in (6, 10, 15, 23, 35, 50, 60, 120)]
    item_ids = rng.choices(range(len(items)), k=600)
    texts = []
    for item_id in item_ids:
        num_edits = len(items[item_id].split()) * rng.choice([0, 1, 2, 2, 2, 4]) // 10
        edited_item = apply_random_edits(rng, items[item_id], num_edits)
        prefix, suffix = (
            generate_text(rng, rng.choice([0, 3, 40]), "de") for _ in range(2)
        )
        texts.append(f"{prefix} {edited_item} {suffix}")
    expected = {
        (doc_id, item_id, len(pattern), distance)
        for doc_id, (item_id, text) in enumerate(zip(item_ids, texts))
        for pattern in [items[item_id].split()]
        if (distance := reference_edit_distance(pattern, text.split()))
        <= len(pattern) // 5
    }
    benchmark_df = table(spark, list(enumerate(items)), ITEMS_SCHEMA)
    actual = set(
        find_contamination(
            create_documents_df(spark, list(enumerate(texts))), benchmark_df
        ).collect()
    )
    assert actual <= expected
    assert len(actual) >= MatchConfig().recall * len(expected)
    assert {match for match in expected if match[3] == 0} <= actual


def test_reported_contamination_matches_substring_search(spark, medium_corpus):
    documents = pd.read_parquet(f"{medium_corpus}/documents.parquet")
    items = pd.read_parquet(f"{medium_corpus}/benchmark.parquet")
    expected = {
        (doc_id, item_id)
        for doc_id, text in zip(documents.doc_id, documents.text)
        for item_id, item in zip(items.item_id, items.text)
        if item in text
    }
    assert {
        row[:2] for row in benchmark_quotations(spark, medium_corpus).collect()
    } == expected


@pytest.mark.parametrize(
    "block_characters", [300, 1_000_000], ids=["several blocks", "one block"]
)
def test_handles_edge_case_documents_and_items(spark, block_characters):
    rng = random.Random(2)
    config = MatchConfig(block_characters=block_characters)
    question = "What is the élan of two plus two in base three?"
    items = [
        (1, question),
        (1, question),
        (None, "zebra"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    clean = [
        (1, None),
        (2, ""),
        (3, "What is the élan of two"),
        (3, "plus two in base three?"),
    ]
    contaminated = [(3, question), (3, question), (None, "A zebra!")]
    reformatted = "WHAT is\nthe ÉLAN - of two, plus two in base three"
    contaminated.append((6, f"{generate_text(rng, 300_000)} {reformatted}"))
    docs_df = create_documents_df(spark, clean + contaminated, "item_id")
    benchmark_df = table(spark, items, ITEMS_SCHEMA)

    matches_df = find_contamination(docs_df, benchmark_df, config).select(
        "doc_id", "item_id", "edit_distance"
    )
    assert Counter(matches_df.collect()) == Counter(
        [(3, 1, 0), (3, 1, 0), (None, None, 0), (6, 1, 0)]
    )
    retained_rows = drop_contaminated(docs_df, benchmark_df, config).collect()
    assert Counter(retained_rows) == Counter((*row, "item_id") for row in clean)


def test_long_item_is_verified_in_full(spark):
    rng = random.Random(3)
    item = generate_text(rng, 10_000)
    edited_item = " ".join(
        "other" if n % 10 == 5 else word for n, word in enumerate(item.split())
    )
    texts = [f"{generate_text(rng, 50)} {item}", edited_item, item[: len(item) // 2]]
    matches_df = find_contamination(
        create_documents_df(spark, [*enumerate(texts)]),
        table(spark, [(7, item)], ITEMS_SCHEMA),
    )
    assert sorted(matches_df.collect()) == [(0, 7, 10_000, 0), (1, 7, 10_000, 1_000)]


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "a b c")])
    benchmark_df = table(spark, [(1, "a b c")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    assert find_contamination(
        create_documents_df(spark, [(1, None)]), benchmark_df
    ).isEmpty()
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
