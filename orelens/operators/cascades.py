"""Trace stops that cascade across machines back to their root stop.

A stop's parent is the most recent stop of another machine in the same area that is still ongoing
and started at most an hour earlier. A self-join by area and hour would be quadratic when an
interlock logs a burst of stops, so parents are found with a segment tree decomposition:

1. Dense-rank each area's start times. A stop can be the parent for a contiguous range of ranks.
2. Split that range into aligned blocks of 1, 2, 4, ... ranks, at most two of each size.
3. Keep the top candidates per block. Each stop then looks up the one block of each size that
   contains its own rank.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orelens.functions.clock import ONE_MICROSECOND, minutes_interval
from orelens.operators.lookups import deduplicate_equipment
from orelens.operators.ordered import Scan, apply_per_group, running_sum
from orelens.operators.outages import is_valid_interval
from orelens.operators.skew import join_lookup
from orelens.scratch import materialize

_STOP_KEY = ("equipment_id", "start_ts")
_BLOCK_KEY = ("area", "level", "block")


def outage_cascades(
    events: DataFrame, equipment: DataFrame, max_lag_min: float = 60
) -> DataFrame:
    """Return each stop with the root of its cascade and its depth from that root."""
    unique_stops = (
        events.filter(is_valid_interval())
        .groupBy(*_STOP_KEY)
        .agg(F.max("end_ts").alias("end_ts"))
    )
    areas = deduplicate_equipment(equipment).select("equipment_id", "area").dropna()
    ranked_stops = materialize(
        _add_start_numbers(
            join_lookup(unique_stops, areas, ["equipment_id"]), max_lag_min
        )
    )
    return _resolve_roots(_find_parents(ranked_stops)).select(
        "stop.*",
        "area",
        F.col("ancestor.equipment_id").alias("root_equipment_id"),
        F.col("ancestor.start_ts").alias("root_start_ts"),
        "depth",
    )


def _add_start_numbers(stops: DataFrame, max_lag_min: float) -> DataFrame:
    """Add each stop's start rank (``number``) and the highest rank a child can have (``last``)."""

    def rank_start_times(boundaries: DataFrame, scan: Scan) -> DataFrame:
        start_times = (
            boundaries.filter("is_start").select("area", "at", "is_start").distinct()
        )
        timeline = boundaries.unionByName(
            start_times.withColumn("step", F.lit(1)), allowMissingColumns=True
        )
        # On timestamp ties, close ranges first, then increment the rank, then assign it to stops.
        order = ["at", "is_start", F.col("step").asc_nulls_last()]
        return (
            scan(timeline, ["area"], order, seen=running_sum("step"))
            .filter(F.col("step").isNull())
            .groupBy("area", *_STOP_KEY)
            .agg(F.min("seen").alias("number"), F.max("seen").alias("last"))
        )

    range_end = F.least(
        "end_ts",
        F.col("start_ts") + minutes_interval(max_lag_min) + F.lit(ONE_MICROSECOND),
    )
    range_bounds = F.stack(F.lit(2), "start_ts", F.lit(True), range_end, F.lit(False))
    return apply_per_group(
        stops.select("area", *_STOP_KEY, range_bounds.alias("at", "is_start")),
        ["area"],
        rank_start_times,
    )


def _find_parents(stops: DataFrame) -> DataFrame:
    max_range_size = stops.agg(F.max(F.col("last") - F.col("number"))).first()[0] or 1
    stop_levels = stops.withColumn(
        "level", F.explode(F.lit(list(range(max_range_size.bit_length()))))
    )

    # Blocks `low` to `high` are fully inside the range. This level only needs boundary blocks whose
    # sibling is not; the rest are covered by larger blocks.
    own_block = F.expr("shiftright(number, level)")
    low = own_block + 1
    high = F.expr("shiftright(last + 1, level)") - 1
    boundary_blocks = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 0, high))
    )

    # A stop's parent must be on a different machine, so keep the top two machines per block.
    recency_window = Window.partitionBy(*_BLOCK_KEY).orderBy(
        F.desc("parent_ts"), "parent_id"
    )
    candidates = (
        stop_levels.filter(low <= high)
        .withColumn("block", F.explode(boundary_blocks))
        .groupBy(*_BLOCK_KEY, F.col("equipment_id").alias("parent_id"))
        .agg(F.max("start_ts").alias("parent_ts"))
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= 2)
        .groupBy(*_BLOCK_KEY)
        .agg(F.collect_list(F.struct("parent_id", "parent_ts")).alias("candidates"))
    )
    parent = F.expr("struct(parent_id AS equipment_id, parent_ts AS start_ts)")
    parent_sort_key = F.expr(
        "if(parent_id != equipment_id, (start_ts - parent_ts, parent_id), NULL)"
    )
    return (
        join_lookup(
            stop_levels.withColumn("block", own_block), candidates, _BLOCK_KEY, "left"
        )
        .select("*", F.inline_outer("candidates"))
        .groupBy(F.struct(*_STOP_KEY).alias("stop"), "area")
        .agg(F.min_by(parent, parent_sort_key).alias("parent"))
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each stop's root and depth by pointer doubling.

    Each iteration replaces a stop's ancestor with that ancestor's ancestor, so a chain of n edges
    takes about log2(n) iterations. Most stops are roots and are excluded from the loop.
    """
    stops = materialize(
        parents.selectExpr(
            "stop",
            "area",
            "coalesce(parent, stop) AS ancestor",
            "int(parent IS NOT NULL) AS depth",
            "parent IS NULL AS at_root",
        )
    )
    edges = stops.filter("NOT at_root")
    while not (unresolved_edges := edges.filter("NOT at_root")).isEmpty():
        ancestor_lookup = edges.selectExpr(
            "stop AS via", "struct(ancestor, depth, at_root) AS next"
        )
        updated_edges = unresolved_edges.join(
            ancestor_lookup, F.expr("ancestor = via"), "left"
        ).selectExpr(
            "stop",
            "area",
            "coalesce(next.ancestor, ancestor) AS ancestor",
            "depth + coalesce(next.depth, 0) AS depth",
            "coalesce(next.at_root, true) AS at_root",
        )
        edges = materialize(edges.filter("at_root").unionByName(updated_edges))
    return stops.filter("at_root").unionByName(edges)
