"""Aggregate logged downtime, using stored durations as is and without merging overlaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelens.functions.clock import day_of
from orelens.functions.numbers import finite, percent, sum_or_zero, round_to_tolerance
from orelens.functions.text import normalize_reason
from orelens.operators.ordered import (
    Scan,
    group_sum,
    apply_per_group,
    row_position,
    running_sum,
)
from orelens.scratch import materialize


def dashboard_downtime(events: DataFrame) -> DataFrame:
    """Count events and sum minutes per start day and machine, keeping null ids and null totals."""
    return (
        events.filter(F.col("start_ts").isNotNull())
        .groupBy(day_of("start_ts").alias("day"), "equipment_id")
        .agg(
            F.count("*").alias("events"),
            F.sum(finite("duration_min")).alias("total_downtime_min"),
        )
    )


def downtime_summary(events: DataFrame) -> DataFrame:
    """Aggregate downtime per start day and machine, dropping null ids; null totals become 0."""
    events_with_id = events.filter(F.col("equipment_id").isNotNull())
    return dashboard_downtime(events_with_id).fillna({"total_downtime_min": 0.0})


def downtime_by_reason(events: DataFrame) -> DataFrame:
    """Rank reasons by total downtime, with each reason's share and the cumulative share.

    Reasons are free text, so their cardinality can be as high as the event count.
    """

    def rank_reasons(totals: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            totals,
            [],
            [round_to_tolerance("total_min").desc(), "reason"],
            position=row_position(),
            so_far=running_sum("total_min"),
            overall=group_sum("total_min"),
        )

    reason = F.coalesce(normalize_reason("reason"), F.lit("unknown")).alias("reason")
    totals = events.groupBy(reason).agg(
        F.count("*").alias("events"),
        sum_or_zero(finite("duration_min")).alias("total_min"),
    )
    return apply_per_group(materialize(totals), [], rank_reasons).select(
        "reason",
        "events",
        "total_min",
        "position",
        percent("total_min", "overall").alias("share_pct"),
        percent("so_far", "overall").alias("cumulative_pct"),
    )
