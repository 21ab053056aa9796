"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from orelens.llm import link_counts, partenum
from orelens.llm.components import find_component_roots
from orelens.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from orelens.llm.queries import near_copy_groups
from orelens.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    table,
)


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    } - {()}


def reference_connected_components(rows, shingle_size, threshold_pct):
    sets = [shingles(text, shingle_size) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if (
            b not in components[a]
            and 100 * min(len(left), len(right)) >= threshold_pct * len(left) > 0
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return Counter(
        (r[0], len(s), min(i, default=None)) for r, s, i in zip(rows, sets, ids)
    )


def reference_link_counts(rows, shingle_size, threshold_pct):
    sets = [shingles(text, shingle_size) for _, text in rows]
    links = Counter()
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if 100 * len(left & right) >= threshold_pct * len(left | right) > 0:
            links.update((a, b))
    return Counter((doc_id, links[i]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("threshold", ["1", "9/10", "4/5", "1/2", "1/5"])
def test_sets_at_threshold_share_a_signature(threshold):
    threshold, rng = Fraction(threshold), np.random.default_rng(0)
    for union_size in [*range(1, 300), *rng.integers(300, 5_000, 100)]:
        features = rng.integers(1 << 64, size=union_size, dtype=np.uint64)
        is_rare = rng.random(union_size) < rng.choice([0, 0.3, 1])
        hamming_distance = int(union_size * (1 - threshold))
        for num_left_only in (0, hamming_distance // 2):
            spans = slice(0, union_size - hamming_distance + num_left_only), slice(
                num_left_only, union_size
            )
            signatures = [
                partenum.compute_signatures(features[span], is_rare[span], threshold)
                for span in spans
            ]
            assert np.intersect1d(*signatures).size


def test_sets_that_only_share_boilerplate_share_no_signature():
    features = np.random.default_rng(1).integers(
        1 << 64, size=(201, 100), dtype=np.uint64
    )
    is_rare = np.arange(200) < 100
    sets = (
        np.concatenate([rare_features, features[0]]) for rare_features in features[1:]
    )
    signatures = np.concatenate(
        [partenum.compute_signatures(s, is_rare, Fraction(9, 10)) for s in sets]
    )
    assert len(set(signatures)) == len(signatures)


@pytest.mark.parametrize(("size", "percent", "block_sets"), [(3, 90, 256), (5, 80, 8)])
def test_components_match_brute_force(spark, request, size, percent, block_sets):
    if block_sets < 256:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(size)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)
    ]
    for length in (2, 12, 40, 130, 700, 20_000):
        texts.append(generate_text(rng, length))
        for _ in range(6):
            texts.append(apply_random_edits(rng, texts[-1] + " end", length // 70))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = jaccard_components(
        create_documents_df(spark, rows), size, percent / 100, block_sets
    )
    assert Counter(result.collect()) == reference_connected_components(
        rows, size, percent
    )


def test_corpus_components_match_brute_force(spark, medium_corpus):
    rows = pd.read_parquet(f"{medium_corpus}/documents.parquet")[
        ["doc_id", "text"]
    ].values
    expected = reference_connected_components(rows, 3, 90)
    assert Counter(near_copy_groups(spark, medium_corpus).collect()) == expected


EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \t\n"), (None, None)],
    *[(4, "One  two"), (5, "one\x0btwo"), (6, "one two"), (7, "É"), (8, "é")],
    *[
        (9, "same row"),
        (9, "same row"),
        (9, "another text"),
        (None, "same row"),
        (None, "alone"),
    ],
]


def test_edge_case_components_match_brute_force(spark):
    result = jaccard_components(
        create_documents_df(spark, EDGE_CASE_ROWS, "set_id", "first", "n_shingles")
    )
    assert Counter(result.collect()) == reference_connected_components(
        EDGE_CASE_ROWS, 5, 80
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, EDGE_CASE_ROWS, "key", "row", "copy")
    )
    expected = set(EDGE_CASE_ROWS) - {(5, "one\x0btwo"), (None, "same row")}
    assert Counter(deduplicated_df.collect()) == Counter(
        (*row, "key", "row", "copy") for row in expected
    )


def test_link_counts_match_brute_force(spark):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)
    ]
    texts.append(generate_text(rng, 300))
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rows = [*enumerate(texts + rng.choices(texts, k=80), 100), *EDGE_CASE_ROWS]
    result = jaccard_join(
        create_documents_df(spark, rows, "n_links", "copies"), block_sets=16
    ).collect()
    assert Counter(row[:3] for row in result) == reference_connected_components(
        rows, 5, 80
    )
    assert Counter(
        (row.doc_id, row.n_links) for row in result
    ) == reference_link_counts(rows, 5, 80)


def test_near_duplicate_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("two blocks met")

    monkeypatch.setattr(link_counts, "_count_between_cliques", fail_if_called)
    text = generate_text(random.Random(3), 200)
    rows = [(doc_id, f"{text} copy{doc_id}") for doc_id in range(2_000)]
    result = jaccard_join(create_documents_df(spark, rows)).select(
        "component_id", "n_links"
    )
    assert Counter(result.collect()) == {(0, 1_999): 2_000}


@pytest.mark.parametrize("join", [jaccard_components, jaccard_join])
def test_empty_input_returns_no_components(spark, join):
    assert join(create_documents_df(spark, [])).isEmpty()


def test_component_root_is_min_node_in_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 999)),
        (7_000, 7_000),
    ]
    roots = find_component_roots(
        table(spark, edges * 2, "a int, b int"), materialize
    ).collect()
    assert sorted(roots) == [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in range(501, 1_000)
    ]
