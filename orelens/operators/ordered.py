"""Skew-tolerant window functions for groups of any size.

A Spark window sorts each group in a single task. ``apply_per_group`` uses a standard window for
ordinary groups. Large groups are range-partitioned into consecutive slices that are windowed in
parallel, and only one aggregate and a few boundary rows per slice are then combined. Both
strategies give the same result::

    def add_previous_ts(df, scan):
        return scan(df, ["equipment_id"], ["reading_ts"], earlier=lag("reading_ts"))

    apply_per_group(readings, ["equipment_id"], add_previous_ts)
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orelens.functions.numbers import ColumnOrName
from orelens.operators.skew import (
    SkewedKeyLookup,
    find_large_groups,
    repartition_by_keys,
    estimate_num_partitions,
)
from orelens.scratch import materialize_to_parquet


@dataclass(frozen=True)
class BoundedWindowColumn:
    """A window expression over at most ``before`` preceding and ``after`` following rows."""

    over: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0


@dataclass(frozen=True)
class CumulativeColumn:
    """An aggregate from the group's first row to ``until``; ``combine`` merges partial results."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName
    until: int = Window.currentRow

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, self.until)
        return self.aggregate(self.value).over(frame)

    def of_slice(self) -> Column:
        """Return the partial aggregate for a whole slice, independent of input row order."""
        return self.aggregate(self.value)

    def carried(self, slice_total: str, cross_slice_window: WindowSpec) -> Column:
        """Return the value carried into a slice, given the partial aggregates of all slices."""
        return self.aggregate(slice_total).over(
            cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def resumed(self, carryover: Column, slice_window: WindowSpec) -> Column:
        return self.combine(carryover, self.over(slice_window))


class _LastNonNullColumn(CumulativeColumn):
    def of_slice(self) -> Column:
        return F.max_by(self.value, F.when(F.isnotnull(self.value), F.col("_rank")))


class _GroupTotalColumn(CumulativeColumn):
    def carried(self, slice_total: str, cross_slice_window: WindowSpec) -> Column:
        return replace(self, value=slice_total).over(cross_slice_window)

    def resumed(self, carryover: Column, slice_window: WindowSpec) -> Column:
        return carryover


class Scan(Protocol):
    """A callable that adds window columns, partitioned by ``keys`` and sorted by ``order``."""

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        /,
        **columns: BoundedWindowColumn | CumulativeColumn,
    ) -> DataFrame: ...


GroupTransform = Callable[[DataFrame, Scan], DataFrame]


def lag(value: ColumnOrName) -> BoundedWindowColumn:
    return BoundedWindowColumn(F.lag(value).over, before=1)


def lead(value: ColumnOrName) -> BoundedWindowColumn:
    return BoundedWindowColumn(F.lead(value).over, after=1)


def rolling(agg_expr: Column, rows: int) -> BoundedWindowColumn:
    """Aggregate over a trailing window of size ``rows``, including the current row."""
    return BoundedWindowColumn(
        lambda window: agg_expr.over(window.rowsBetween(1 - rows, 0)), before=rows - 1
    )


def running_sum(value: ColumnOrName) -> CumulativeColumn:
    return CumulativeColumn(F.sum, _add_skipping_nulls, value)


def running_max(value: ColumnOrName) -> CumulativeColumn:
    return CumulativeColumn(F.max, F.greatest, value)


def running_min(value: ColumnOrName) -> CumulativeColumn:
    return CumulativeColumn(F.min, F.least, value)


def max_before(value: ColumnOrName) -> CumulativeColumn:
    """Compute the maximum over all preceding rows, excluding the current row."""
    return CumulativeColumn(F.max, F.greatest, value, until=-1)


def last_non_null_before(value: ColumnOrName) -> CumulativeColumn:
    """Find the last non-null value among all preceding rows, excluding the current row."""
    last_non_null = partial(F.last, ignorenulls=True)
    return _LastNonNullColumn(
        last_non_null, lambda older, newer: F.coalesce(newer, older), value, until=-1
    )


def group_sum(value: ColumnOrName) -> CumulativeColumn:
    return _GroupTotalColumn(
        F.sum, _add_skipping_nulls, value, until=Window.unboundedFollowing
    )


def row_position() -> CumulativeColumn:
    """Number rows from 1 within each group, without the 32-bit limit of ``row_number``."""
    return running_sum(F.lit(1))


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    job: GroupTransform,
    large_job: GroupTransform | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply a per-group transform, passing it the window scan that suits the group size.

    Ordinary groups are shuffled once, up front, so aggregates and scans in ``job`` whose keys
    include ``keys`` need no further shuffle. If given, ``large_job`` replaces ``job`` for large
    groups. Pass ``sized_by`` to size the groups on a superset of ``rows`` that is cheaper to scan.
    """
    large_groups = find_large_groups(rows if sized_by is None else sized_by, keys)
    ordinary_df, large_df = large_groups.split(rows)
    if keys:
        ordinary_df = repartition_by_keys(
            ordinary_df, keys, large_groups.ordinary_count
        )
    result = job(ordinary_df, _scan_unsliced)
    if not large_groups:
        return result
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = max(
        shuffle_partitions, estimate_num_partitions(spark, large_groups.large_count)
    )
    return result.unionByName(
        (large_job or job)(large_df, partial(_scan_sliced, num_slices))
    )


def _add_skipping_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _scan_unsliced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **columns: BoundedWindowColumn | CumulativeColumn,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: column.over(window) for name, column in columns.items()}
    )


def _scan_sliced(
    slices: int,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **columns: BoundedWindowColumn | CumulativeColumn,
) -> DataFrame:
    # Breaking ties by input partition id lets equal rows span slices, while a retried task still
    # partitions its rows the same way. Range boundaries vary between evaluations, so materialize
    # the slices before deriving anything from them.
    materialized_df = materialize_to_parquet(
        rows.withColumn("_tie", F.spark_partition_id())
        .repartitionByRange(slices, *keys, *order, "_tie")
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_rank": F.monotonically_increasing_id()}
        )
        .drop("_tie")
    )
    cumulative_cols = {
        name: spec
        for name, spec in columns.items()
        if isinstance(spec, CumulativeColumn)
    }
    bounded_cols = {
        name: spec
        for name, spec in columns.items()
        if isinstance(spec, BoundedWindowColumn)
    }
    if cumulative_cols:
        carryover_lookup = SkewedKeyLookup(
            _compute_slice_carryover(materialized_df, keys, cumulative_cols),
            [*keys, "_slice"],
        )
        materialized_df = carryover_lookup.join_onto(materialized_df)
    # Force one task per slice: hash partitioning or AQE coalescing would combine several slices.
    sliced_df = materialized_df.repartitionById(slices, "_slice")
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_rank")
    if cumulative_cols:
        sliced_df = sliced_df.withColumns(
            {
                name: spec.resumed(F.col("_carry")[name], slice_window)
                for name, spec in cumulative_cols.items()
            }
        )
    if bounded_cols:
        sliced_df = _fix_slice_boundaries(sliced_df, keys, slice_window, bounded_cols)
    schema = _scan_unsliced(rows, keys, order, **columns).schema
    return sliced_df.select(*schema.names).to(schema.toNullable())


def _compute_slice_carryover(
    sliced_df: DataFrame, keys: Sequence[str], columns: Mapping[str, CumulativeColumn]
) -> DataFrame:
    """For each group and slice, compute each column's carryover from the group's other slices."""
    slice_totals = sliced_df.groupBy(*keys, "_slice").agg(
        *(spec.of_slice().alias(name) for name, spec in columns.items())
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = F.struct(
        *(
            spec.carried(name, cross_slice_window).alias(name)
            for name, spec in columns.items()
        )
    )
    return slice_totals.select(*keys, "_slice", carryover.alias("_carry"))


def _fix_slice_boundaries(
    sliced_df: DataFrame,
    keys: Sequence[str],
    slice_window: WindowSpec,
    columns: Mapping[str, BoundedWindowColumn],
) -> DataFrame:
    """Compute the columns per slice, then recompute rows whose frame crosses a slice boundary."""
    max_preceding = max(spec.before for spec in columns.values())
    max_following = max(spec.after for spec in columns.values())
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = sliced_df.withColumns(
        {
            "_rows_before": F.row_number().over(slice_window) - 1,
            "_rows_after": F.count("*").over(full_slice_window)
            - F.row_number().over(slice_window),
        }
    )
    has_full_frame = (F.col("_rows_before") >= max_preceding) & (
        F.col("_rows_after") >= max_following
    )
    is_near_boundary = (
        F.least("_rows_before", "_rows_after") < max_preceding + max_following
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice", "_rows_before")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: spec.over(window) for name, spec in columns.items()}

    interior_df = indexed_df.withColumns(build_window_columns(slice_window)).filter(
        has_full_frame
    )
    boundary_df = (
        indexed_df.filter(is_near_boundary)
        .withColumns(build_window_columns(cross_slice_window))
        .filter(~has_full_frame)
    )
    return interior_df.unionByName(boundary_df)
