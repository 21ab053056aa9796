"""Per-machine sums over a trailing time window, computed in linear time.

A sliding range frame re-aggregates the whole window for every row, which is quadratic for
high-frequency readings. This module computes window sums as differences of running sums instead.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.clock import ONE_MICROSECOND
from orelens.functions.measures import MACHINE_KEY, READING_KEY
from orelens.functions.numbers import ColumnOrName, as_column
from orelens.operators.moments import apply_per_machine_timeline
from orelens.operators.ordered import Scan, running_sum

_GRID = 64


def split_coarse_fine(value: ColumnOrName) -> tuple[Column, Column]:
    """Split a value into its nearest multiple of 1/64 and a remainder, to be summed separately.

    Subtracting running sums exposes accumulated floating-point error. The coarse parts sum
    exactly, and the remainders are small enough that their rounding error is negligible.
    """
    value = as_column(value)
    coarse = F.rint(value * _GRID) / _GRID
    return coarse, value - coarse


def sliding_sums(
    readings: DataFrame,
    period: timedelta,
    values: Mapping[str, Column],
    *,
    include_now: bool,
    own: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum the non-null ``values`` over the trailing ``period``, one row per machine and timestamp.

    The window is ``(t - period, t]`` with ``include_now`` and ``[t - period, t)`` without it.
    ``own`` adds aggregates over only the readings at the row's timestamp.
    """
    own = own or {}
    timestamp_aggs = {**own, **{name: F.sum(value) for name, value in values.items()}}
    agg_exprs = [expr.alias(name) for name, expr in timestamp_aggs.items()]

    def subtract_prefix_sums(timeline_df: DataFrame, _: Scan) -> DataFrame:
        end_offset = timedelta() if include_now else ONE_MICROSECOND
        sum_exprs = (
            f"{_prefix_sum_sql(v, end_offset)} - {_prefix_sum_sql(v, end_offset + period)} AS {v}"
            for v in values
        )
        return timeline_df.selectExpr(*READING_KEY, *own, *sum_exprs)

    def sum_with_sweep_line(timeline_df: DataFrame, scan: Scan) -> DataFrame:
        # The window may start in another slice, so emit an add and a remove event per timestamp.
        timestamp = F.col("reading_ts")
        sign = F.col("sign")
        events = F.stack(
            F.lit(2), timestamp, F.lit(1), timestamp + F.lit(period), F.lit(-1)
        )
        running_sums_df = scan(
            timeline_df.select("*", events.alias("at", "sign")),
            MACHINE_KEY,
            ["at", sign.asc() if include_now else sign.desc()],
            **{f"{name}_held": running_sum(sign * F.col(name)) for name in values},
        )
        sum_exprs = (f"{v}_held - {0 if include_now else v} AS {v}" for v in values)
        return running_sums_df.filter(sign == 1).selectExpr(
            *READING_KEY, *own, *sum_exprs
        )

    return apply_per_machine_timeline(
        readings, agg_exprs, subtract_prefix_sums, large_job=sum_with_sweep_line
    )


def _prefix_sum_sql(name: str, offset: timedelta) -> str:
    """Build SQL for a machine's cumulative sum up to ``offset`` before the current timestamp."""
    upper_bound = (
        f"INTERVAL '{offset.total_seconds():.6f}' SECOND PRECEDING"
        if offset
        else "CURRENT ROW"
    )
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound}"
    return f"coalesce(sum({name}) OVER (PARTITION BY equipment_id ORDER BY reading_ts {frame}), 0)"
