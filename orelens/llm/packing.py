"""Best-fit bin packing of pieces into sequences, with a lower bound to measure packing quality.

Pieces are hashed into bounded-size partitions, and each partition is packed by best-fit decreasing.
Dual feasible functions (Fekete and Schepers, 2001) give a lower bound on the number of sequences a
partition needs. A partition that meets its bound is provably optimal and is left unchanged.
Partitions with an optimality gap are paired up and repacked together. Packing uses only lengths.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelens.functions.numbers import named
from orelens.llm.tasks import map_groups
from orelens.scratch import materialize_to_parquet

# A piece is a (length, serial number) tuple; a sequence is a list of pieces.
Piece = tuple[int, int]
Packing = list[list[Piece]]

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "lower_bound",
)
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} long" for name in ("serial", "length", *PLACEMENT_COLUMNS)
)
_STAIRCASE_STEPS = 20
_SEQUENCE_BITS = 32


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_size: int = 20_000,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each row to a sequence whose total ``length`` is at most ``capacity``.

    Adds ``sequence_id``, the ``offset`` within the sequence (contiguous from 0), the row's
    ``partition``, that partition's sequence count (``partition_sequences``) and a ``lower_bound``
    on that count. A task holds at most two partitions of about ``partition_size`` lengths each.
    Any optimality gap remaining after ``exchanges`` repacking rounds is reported as is.

    Duplicate rows are placed separately. Rows whose length is null or outside 1..capacity get null
    placements. Existing columns with the same names as the added ones are replaced. Empty input
    gives empty output.
    """
    pieces = pieces.drop(*PLACEMENT_COLUMNS)
    indexed_df = materialize_to_parquet(
        pieces.select(
            F.monotonically_increasing_id().alias("serial"),
            F.col("length").cast("long"),
            F.struct(*map(named, pieces.columns)).alias("row"),
        )
    )
    lengths = indexed_df.filter(F.col("length").between(1, capacity)).select(
        "length", "serial"
    )
    num_partitions = max(-(-indexed_df.count() // partition_size), 1)
    placements = _compute_placements(lengths, num_partitions, capacity, exchanges)
    packed_df = indexed_df.join(
        placements.drop("length").hint("shuffle_hash"), "serial", "left"
    )
    return packed_df.select("row.*", *PLACEMENT_COLUMNS)


def best_fit_decreasing(pieces: Iterable[Piece], capacity: int) -> Packing:
    """Assign each piece, longest first, to the sequence where it leaves the least free space."""
    sequences: Packing = []
    by_free_space = defaultdict(list)
    # Bit r is set while some sequence has a remaining capacity of exactly r.
    free_space_mask = 0
    for piece in sorted(pieces, reverse=True):
        length = piece[0]
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            sequence = by_free_space[free_space].pop()
            if not by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, sequence = capacity, []
            sequences.append(sequence)
        sequence.append(piece)
        by_free_space[free_space - length].append(sequence)
        free_space_mask |= 1 << (free_space - length)
    return sequences


def lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return the best lower bound on the sequence count from several dual feasible functions.

    A dual feasible function rescales lengths so that pieces that fit together still fit. The
    rescaled total, rounded up to whole sequences, is therefore a lower bound.
    """
    counts = np.bincount(np.fromiter(lengths, np.int64), minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_lengths = np.cumsum(counts * sizes)

    # Pieces below a threshold count as 0; those above capacity - threshold count as a full sequence.
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    medium_totals = cum_lengths[capacity - thresholds] - cum_lengths[thresholds - 1]
    bounds = [
        (
            cum_counts[-1]
            - cum_counts[capacity - thresholds]
            - (-medium_totals // capacity)
        ).max()
    ]

    # Round lengths down to units of capacity / (k + 1), then count each unit as capacity / k.
    for k in range(1, _STAIRCASE_STEPS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        rescaled = np.where(remainder == 0, sizes * k, steps * capacity)
        bounds.append(-(-(counts @ rescaled) // (capacity * k)))
    return int(max(bounds))


def _compute_placements(
    lengths: DataFrame, num_partitions: int, capacity: int, exchanges: int
) -> DataFrame:
    """Pack each partition, then repack those with an optimality gap in a pairwise merge tree."""
    schema = f"{_PLACEMENT_SCHEMA}, goes_on boolean"
    partitioned = lengths.withColumn(
        "partition", F.pmod(F.xxhash64("serial"), F.lit(num_partitions))
    )
    placements = map_groups(
        partitioned, ["partition"], partial(_pack_partition, capacity), schema
    )
    finalized = []
    for round_num in range(1, min(exchanges, (num_partitions - 1).bit_length()) + 1):
        placements = materialize_to_parquet(placements)
        to_repack = placements.filter("goes_on")
        if to_repack.isEmpty():
            break
        finalized.append(placements.filter("NOT goes_on"))
        pair_id = F.shiftright("partition", round_num).alias("pair")
        paired = to_repack.select(
            pair_id, "partition", "sequence_id", "length", "serial"
        )
        placements = map_groups(
            paired, ["pair"], partial(_repack_partition_pair, capacity), schema
        )
    return reduce(DataFrame.unionByName, finalized, placements).drop("goes_on")


def _pack_partition(capacity: int, key: tuple, pieces: list[Piece]) -> Iterator[tuple]:
    return _emit_placements(
        key[0], best_fit_decreasing(pieces, capacity), capacity, may_go_on=True
    )


def _repack_partition_pair(
    capacity: int, _: tuple, members: list[tuple]
) -> Iterator[tuple]:
    """Repack two partitions together. The fuller half is final; the rest may be repacked again."""
    partitions = sorted({member[0] for member in members})
    sequences_by_id = defaultdict(list)
    for _, sequence_id, length, serial in sorted(members, reverse=True):
        sequences_by_id[sequence_id].append((length, serial))
    sequences = list(sequences_by_id.values())
    if len(partitions) == 2:
        sequences = sorted(_repack(sequences, capacity), key=_used_capacity)
        split_idx = (
            np.searchsorted(np.cumsum(list(map(len, sequences))), len(members) / 2) + 1
        )
        yield from _emit_placements(
            partitions[1], sequences[split_idx:], capacity, may_go_on=False
        )
        sequences = sequences[:split_idx]
    yield from _emit_placements(partitions[0], sequences, capacity, may_go_on=True)


def _repack(sequences: Packing, capacity: int) -> Packing:
    """Return the smallest of the current packing, a repack of underfilled sequences, or of all."""
    full = [sequence for sequence in sequences if _used_capacity(sequence) == capacity]
    underfilled = [
        sequence for sequence in sequences if _used_capacity(sequence) < capacity
    ]
    return min(
        sequences,
        full + best_fit_decreasing(chain.from_iterable(underfilled), capacity),
        best_fit_decreasing(chain.from_iterable(sequences), capacity),
        key=len,
    )


def _emit_placements(
    partition: int, sequences: Packing, capacity: int, may_go_on: bool
) -> Iterator[tuple]:
    bound = lower_bound(
        (length for length, _ in chain.from_iterable(sequences)), capacity
    )
    partition_stats = (
        partition,
        len(sequences),
        bound,
        may_go_on and len(sequences) > bound,
    )
    for sequence_id, sequence in enumerate(sequences, partition << _SEQUENCE_BITS):
        offset = 0
        for length, serial in sequence:
            yield serial, length, sequence_id, offset, *partition_stats
            offset += length


def _used_capacity(sequence: list[Piece]) -> int:
    return sum(length for length, _ in sequence)
