"""Exact verification of arbitrarily large candidate groups in bounded-size tasks.

A neighbourhood consists of a hub and the sets that may be similar to it or to each other. The first
pass splits it into small blocks that each include the hub. This resolves most neighbourhoods and
identifies the sets connected to the hub. For multi-block neighbourhoods, a second pass compares the
still unconnected sets with all others, one block pair per task, shuffling only their symmetric
differences from the hub. Sets already connected to the hub need no comparison with each other.
Each task returns component membership rather than all matching pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.llm.shingles import label_components
from orelens.llm.tasks import Materializer, map_groups
from orelens.operators.skew import join_lookup

_BLOCK_SHINGLES = 1 << 20
# Small blocks are cheaper per set in the first pass, while large blocks are cheaper in the second.
_FIRST_BLOCKS_PER_BLOCK = 4


def find_connecting_edges(
    members: DataFrame,
    shingles: DataFrame,
    similarity: Fraction,
    block_sets: int,
    store: Materializer,
) -> DataFrame:
    """Return edges that form the same connected components as all links within the neighbourhoods.

    ``members`` has columns ``hub``, ``set_id`` and ``n_shingles``, and ``shingles`` must cover all
    of those sets. A block holds about ``block_sets`` sets, or fewer if the sets are large.
    """
    hubs = store(count_blocks_per_hub(members, block_sets))
    block_components = store(
        map_groups(
            assign_initial_blocks(members, hubs, shingles),
            ["hub", "blocks", "block"],
            partial(_link_within_block, similarity),
            "hub binary, set_id binary, first binary, n_shingles long, difference binary",
        )
    )
    edges = block_components.select("set_id", "first")
    if hubs.filter("blocks > 1").isEmpty():
        return edges
    multi_block_members = block_components.filter("difference IS NOT NULL").withColumn(
        "apart", F.expr("first != hub")
    )
    cross_block_edges = map_groups(
        assign_block_pairs(multi_block_members, block_sets).drop("own", "first"),
        ["hub", "left", "right"],
        partial(_link_across_blocks, similarity),
        "set_id binary, first binary",
    )
    return edges.union(store(cross_block_edges.distinct()))


def count_blocks_per_hub(members: DataFrame, block_sets: int) -> DataFrame:
    """Return the number of first-pass ``blocks`` required for each ``hub``."""
    num_blocks = _required_blocks(
        F.col("n_shingles"), block_sets / _FIRST_BLOCKS_PER_BLOCK
    )
    return members.groupBy("hub").agg(num_blocks.alias("blocks"))


def assign_initial_blocks(
    members: DataFrame, hubs: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Hash each member to a ``block``, replicate its hub to every block, and join the shingles."""
    with_counts = join_lookup(
        members, hubs.filter("blocks > 1"), ["hub"], "left"
    ).fillna(1)
    assignments = with_counts.selectExpr(
        "hub", "blocks", "pmod(xxhash64(set_id), blocks) AS block", "set_id"
    )
    assignments = assignments.union(
        hubs.selectExpr("hub", "blocks", "explode(sequence(0, blocks - 1))", "hub")
    )
    return join_lookup(assignments, shingles, ["set_id"])


def assign_block_pairs(members: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each member to the block pairs in which it must be compared.

    Members flagged ``apart`` go to open blocks, and each open block is paired with every block.
    The output has the pair's key (``hub``, ``left``, ``right``), followed by the member's ``own``
    block and its remaining columns.
    """
    is_apart = F.col("apart")
    diff_size = F.length("difference") / 8
    passthrough_cols = members.drop("hub", "apart").columns
    block_counts = members.groupBy("hub").agg(
        _required_blocks(diff_size, block_sets, is_apart).alias("open"),
        _required_blocks(diff_size, block_sets, ~is_apart).alias("closed"),
    )
    return (
        join_lookup(members, block_counts.filter("open > 0"), ["hub"])
        .selectExpr(
            "hub",
            *passthrough_cols,
            "if(apart, pmod(xxhash64(set_id), open), open + pmod(xxhash64(set_id), closed)) AS own",
            "explode(sequence(0, if(apart, open + closed, open) - 1)) AS other",
        )
        .withColumns(
            {"left": F.least("own", "other"), "right": F.greatest("own", "other")}
        )
        .select("hub", "left", "right", "own", *passthrough_cols)
    )


def _required_blocks(
    set_size: Column, block_sets: float, condition: Column | bool = True
) -> Column:
    """Return an aggregate for the number of blocks needed by the sets matching ``condition``."""
    block_fraction = F.greatest(set_size / _BLOCK_SHINGLES, F.lit(1 / block_sets))
    return F.ceil(F.sum(F.when(F.lit(condition), block_fraction).otherwise(0)))


def _link_within_block(
    similarity: Fraction, key: tuple, members: list[tuple]
) -> Iterator[tuple]:
    """Yield each set with the first set of its component within the block. The hub sorts first."""
    hub, num_blocks, _ = key
    members.sort(key=lambda member: (member[0] != hub, member[0]))
    sets = [np.frombuffer(shingles, np.uint64) for _, shingles in members]
    roots = label_components(sets, np.array(list(map(len, sets))), similarity)
    for (set_id, _), shingles, root in zip(members, sets, roots):
        difference = (
            np.setxor1d(shingles, sets[0], True).tobytes() if num_blocks > 1 else None
        )
        yield hub, set_id, members[root][0], len(shingles), difference


def _link_across_blocks(
    similarity: Fraction, _: tuple, members: list[tuple]
) -> Iterator[tuple]:
    ids, sizes, differences = zip(*sorted(members))
    sets = [np.frombuffer(difference, np.uint64) for difference in differences]
    for set_id, root in zip(ids, label_components(sets, np.array(sizes), similarity)):
        if set_id != ids[root]:
            yield set_id, ids[root]
