"""Exact top-k inner product search with term-at-a-time scoring.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. For
each (block, shard) pair, an inverted index is built over the shard. Each query scatter-adds the
weighted postings of its non-zero terms into a dense score array, and a partial selection takes the
top k. Shard results are then merged per query. There is no pruning, broadcasting or approximation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelens.llm.tasks import map_groups, sizes_to_offsets
from orelens.scratch import materialize_to_parquet

_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Return null if any is null or non-finite."""
    components = vector.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame, corpus: DataFrame, k: int, block_components: int = 1 << 19
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and an integer array ``weights``. Ties are broken by the smaller id,
    and corpus rows with the query's own id are excluded. Each task holds about ``block_components``
    vector components from each input.

    Rows with a null id, array or component are dropped. Shorter arrays are treated as zero-padded,
    and scores are clamped to the int64 range. Duplicate corpus rows count as separate matches.
    Identical queries are deduplicated, while different queries with the same id run separately.
    Other columns are ignored. The result is empty if either input is empty.
    """
    queries_df = materialize_to_parquet(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query", F.monotonically_increasing_id())
    )
    # A query returns at most k copies of a row, so cap duplicates at k to avoid shard skew.
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    counts_df = _filter_valid_vectors(corpus).groupBy("vec_id", "weights").count()
    corpus_df = materialize_to_parquet(
        counts_df.select("vec_id", "weights", copies).drop("col")
    )

    num_blocks, num_shards = (
        _count_blocks(df, block_components) for df in (queries_df, corpus_df)
    )
    query_blocks_df = queries_df.withColumns(
        {"block": _assign_block(num_blocks), "shard": _explode_block_ids(num_shards)}
    )
    corpus_shards_df = corpus_df.withColumns(
        {"block": _explode_block_ids(num_blocks), "shard": _assign_block(num_shards)}
    )
    matches_df = map_groups(
        query_blocks_df.unionByName(corpus_shards_df, allowMissingColumns=True),
        ["block", "shard"],
        partial(_search_shard, k),
        "query long, query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class InvertedIndex:
    """An index from each term to its posting list of row indices and non-zero weights."""

    def __init__(self, vectors: list[list[int]]):
        sizes = np.array(list(map(len, vectors)))
        weights = np.concatenate([np.array(vector, np.int64) for vector in vectors])
        rows = np.repeat(np.arange(len(vectors)), sizes)
        terms = np.arange(len(weights)) - sizes_to_offsets(sizes)[rows]
        nonzero = np.flatnonzero(weights)
        term_order = nonzero[np.argsort(terms[nonzero], kind="stable")]
        boundaries = np.cumsum(np.bincount(terms[term_order]))[:-1]
        self._postings = list(
            zip(
                np.split(rows[term_order], boundaries),
                np.split(weights[term_order], boundaries),
            )
        )
        self._rows = len(vectors)
        self._heaviest = max(int(weights.max(initial=0)), -int(weights.min(initial=0)))

    def scores(self, query: list[int]) -> np.ndarray:
        """Return the inner product of the query with every indexed row."""
        may_overflow = self._heaviest * sum(map(abs, query)) > _LONG.max
        scores = np.zeros(self._rows, object if may_overflow else np.int64)
        for query_weight, (rows, weights) in zip(query, self._postings):
            if query_weight:
                np.add.at(
                    scores,
                    rows,
                    weights.astype(scores.dtype, copy=False) * query_weight,
                )
        return (
            scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            if may_overflow
            else scores
        )


def _search_shard(k: int, _: tuple, members: list[tuple]) -> Iterator[tuple]:
    corpus_rows = sorted(
        (row for row in members if row[2] is None), key=lambda row: row[0]
    )
    if not corpus_rows:
        return
    ids = np.array([vec_id for vec_id, _, _ in corpus_rows])
    index = InvertedIndex([weights for _, weights, _ in corpus_rows])
    for query_id, weights, query_key in members:
        if query_key is not None:
            is_candidate = ids != query_id
            candidate_ids = ids[is_candidate]
            scores = index.scores(weights)[is_candidate]
            for i in _top_k_indices(scores, k):
                yield query_key, query_id, candidate_ids[i], scores[i]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores, unsorted. Ties are broken by the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("weights").cast("array<long>")
    )
    return typed_df.filter(F.isnotnull("vec_id") & F.forall("weights", F.isnotnull))


def _count_blocks(df: DataFrame, block_components: int) -> int:
    (total,) = df.agg(F.sum(F.size("weights") + 1)).first()
    return (total or 0) // block_components + 1


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id", "weights"), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
