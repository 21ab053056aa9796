"""Test top-k search against a brute-force ranking of all inner products."""

import math
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orelens.llm.queries import nearest_embeddings
from orelens.llm.search import quantize, top_k
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, weights array<long>"


def reference_top_k(queries, corpus, k):
    results = Counter()
    for query_id, query in queries:
        products = (
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in corpus
            if n != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(sorted(products)[:k], 1):
            results[query_id, rank, vec_id, -neg_score] += 1
    return results


def test_nearest_embeddings_match_brute_force(spark, medium_corpus):
    embeddings = pd.read_parquet(f"{medium_corpus}/embeddings.parquet")
    vectors = (
        [math.floor(256 * float(x)) for x in vector] for vector in embeddings.embedding
    )
    rows = list(zip(embeddings.vec_id, vectors))
    expected = reference_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert Counter(nearest_embeddings(spark, medium_corpus).collect()) == expected


@pytest.mark.parametrize("block_components", [60, 1 << 19])
def test_ties_sparse_vectors_and_duplicates_rank_consistently_across_block_sizes(
    spark, block_components
):
    rng = random.Random(0)
    corpus = [
        (n, rng.choices([0, 0, 1, -2], k=rng.randint(0, 6))) for n in range(-20, 200)
    ]
    corpus += [(500, [9, 9])] * 300
    queries = corpus[:40]
    input_dfs = (table(spark, rows, VECTORS_SCHEMA) for rows in (queries * 2, corpus))
    result = top_k(
        *(df.withColumn("query", F.lit("x")) for df in input_dfs), 3, block_components
    )
    assert Counter(result.collect()) == reference_top_k(queries, corpus, 3)


def test_invalid_rows_are_excluded_and_scores_fit_in_int64(spark):
    rows = [
        (0, [1e30]),
        (1, [1e30]),
        (2, [-0.001]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
    ]
    rows += [(6, [1.0, -math.inf]), (None, [1.0])]
    raw_df = table(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = raw_df.withColumn("weights", quantize(F.col("embedding"), 256))
    result = top_k(vectors_df.where("vec_id NOT IN (1, 2)"), vectors_df, 5).collect()
    assert sorted(result) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 1 - 2**63)]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    vectors_df = table(spark, [(1, [1]), (2, [2])], VECTORS_SCHEMA)
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
