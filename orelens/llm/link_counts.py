"""Exact link counts per shingle set, without materializing the linked pairs.

By the triangle inequality, sets within half the maximum distance of the same hub are all linked to
each other. Links in such a clique are counted from its size alone, however large it is. The
remaining pairs in a neighbourhood are compared one block pair at a time. A pair that appears in
several neighbourhoods is counted only in the first.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelens.llm.neighbourhoods import (
    count_blocks_per_hub,
    assign_initial_blocks,
    assign_block_pairs,
)
from orelens.llm.shingles import intersection_sizes, adjacency_matrix
from orelens.llm.tasks import Materializer, map_groups
from orelens.operators.skew import join_lookup


def link_counts(
    copies: DataFrame,
    members: DataFrame,
    shingles: DataFrame,
    similarity: Fraction,
    block_sets: int,
    store: Materializer,
) -> DataFrame:
    """Return ``n_links`` per ``set_id``: how many other documents each of its ``copies`` links to.

    See ``neighbourhoods.find_connecting_edges`` for the other arguments.
    """
    hub_diffs = store(
        map_groups(
            assign_initial_blocks(
                members, store(count_blocks_per_hub(members, block_sets)), shingles
            ),
            ["hub", "blocks", "block"],
            _differences_from_hub,
            "hub binary, set_id binary, n_shingles long, difference binary",
        )
    )
    sets = store(_with_cliques(copies, hub_diffs, similarity))
    block_pair_counts = map_groups(
        assign_block_pairs(_candidates(hub_diffs, sets), block_sets),
        ["hub", "left", "right"],
        partial(_count_between_cliques, similarity),
        "set_id binary, outside long",
    )
    inter_clique_counts = block_pair_counts.groupBy("set_id").agg(
        F.sum("outside").alias("outside")
    )
    intra_clique_counts = sets.groupBy("clique").agg(
        (F.sum("copies") - 1).alias("inside")
    )
    return (
        join_lookup(sets.select("set_id", "clique"), intra_clique_counts, ["clique"])
        .join(inter_clique_counts, "set_id", "left")
        .selectExpr("set_id", "inside + coalesce(outside, 0) AS n_links")
    )


def _differences_from_hub(key: tuple, members: list[tuple]) -> Iterator[tuple]:
    """Yield each set's symmetric difference from the hub.

    The hub is replicated to every block, so only block 0 emits it.
    """
    hub, _, block = key
    sets = {set_id: np.frombuffer(shingles, np.uint64) for set_id, shingles in members}
    for set_id, shingles in sets.items():
        if set_id != hub or block == 0:
            yield hub, set_id, len(shingles), np.setxor1d(
                shingles, sets[hub], True
            ).tobytes()


def _with_cliques(
    copies: DataFrame, hub_diffs: DataFrame, similarity: Fraction
) -> DataFrame:
    """Add each set's ``clique`` and the hashes of its ``hubs`` (at most one per signature)."""
    numerator = similarity.numerator
    denominator = similarity.denominator
    diff_size = F.expr("length(difference) DIV 8")
    is_close = diff_size * (denominator + numerator) <= F.col("n_shingles") * (
        denominator - numerator
    )
    memberships = hub_diffs.groupBy("set_id").agg(
        F.min(F.when(is_close, F.col("hub"))).alias("clique"),
        F.collect_list(F.xxhash64("hub")).alias("hubs"),
    )
    return copies.join(memberships, "set_id", "left").withColumn(
        "clique", F.coalesce("clique", "set_id")
    )


def _candidates(hub_diffs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return neighbourhood members, flagging those outside the hub's clique as ``apart``.

    Pairs within the hub's clique do not need to be compared.
    """
    hubs = hub_diffs.filter("set_id = hub").join(sets, "set_id")
    hub_cliques = hubs.select("hub", F.col("clique").alias("hub_clique"))
    return join_lookup(hub_diffs.join(sets, "set_id"), hub_cliques, ["hub"]).select(
        "hub",
        F.expr("clique != hub_clique AS apart"),
        "set_id",
        "n_shingles",
        "difference",
        "copies",
        "clique",
        F.filter("hubs", lambda hub_hash: hub_hash < F.xxhash64("hub")).alias(
            "earlier_hubs"
        ),
    )


def _count_between_cliques(
    similarity: Fraction, key: tuple, members: list[tuple]
) -> Iterator[tuple]:
    _, left, right = key
    blocks, ids, sizes, differences, copies, cliques, earlier_hubs = zip(*members)
    sets = [np.frombuffer(difference, np.uint64) for difference in differences]
    link_mask = adjacency_matrix(
        sets, np.array(sizes), similarity
    ) & _pairwise_not_equal(cliques)
    link_mask &= (
        intersection_sizes([np.array(hubs, np.int64) for hubs in earlier_hubs]) == 0
    )
    if left != right:
        link_mask &= _pairwise_not_equal(blocks)
    return (
        (set_id, count)
        for set_id, count in zip(ids, link_mask @ np.array(copies))
        if count
    )


def _pairwise_not_equal(labels: tuple) -> np.ndarray:
    _, codes = np.unique(np.array(labels, object), return_inverse=True)
    return codes[:, None] != codes
