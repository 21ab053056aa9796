"""Transforms that first aggregate readings to one row per machine and timestamp.

A high-frequency logger has nearly as many distinct timestamps as readings, so map-side aggregation
saves little. Its readings are instead repartitioned by timestamp, with the partition count scaled
to the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from orelens.functions.clock import day_of
from orelens.functions.measures import MACHINE_KEY, MACHINE_DAY_KEY, READING_KEY
from orelens.operators.ordered import GroupTransform, Scan, apply_per_group
from orelens.operators.skew import apply_with_single_shuffle


def apply_per_machine_timeline(
    readings: DataFrame,
    timestamp_aggs: Sequence[Column],
    job: GroupTransform,
    large_job: GroupTransform | None = None,
) -> DataFrame:
    """Run ``apply_per_group`` by machine, passing ``job`` one aggregated row per timestamp."""

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy(*READING_KEY).agg(*timestamp_aggs)

    def transform_ordinary_groups(df: DataFrame, scan: Scan) -> DataFrame:
        return job(aggregate_by_timestamp(df), scan)

    def transform_large_groups(df: DataFrame, scan: Scan) -> DataFrame:
        return (large_job or job)(
            apply_with_single_shuffle(df, READING_KEY, aggregate_by_timestamp), scan
        )

    return apply_per_group(
        readings, MACHINE_KEY, transform_ordinary_groups, transform_large_groups
    )


def aggregate_timestamps_by_day(
    readings: DataFrame, timestamp_aggs: Sequence[Column], daily_aggs: Sequence[Column]
) -> DataFrame:
    """Apply ``timestamp_aggs`` by machine and timestamp, then ``daily_aggs`` by machine and day."""

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy("day", *READING_KEY).agg(*timestamp_aggs)

    def aggregate_ordinary_groups(df: DataFrame) -> DataFrame:
        return aggregate_by_timestamp(df).groupBy(*MACHINE_DAY_KEY).agg(*daily_aggs)

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        return (
            apply_with_single_shuffle(df, READING_KEY, aggregate_by_timestamp)
            .groupBy(*MACHINE_DAY_KEY)
            .agg(*daily_aggs)
        )

    readings_with_day = readings.withColumn("day", day_of("reading_ts"))
    return apply_with_single_shuffle(
        readings_with_day,
        MACHINE_DAY_KEY,
        aggregate_ordinary_groups,
        aggregate_large_groups,
    )
