"""Downtime queries: outage periods, causes and production losses."""

from pyspark.sql import DataFrame, SparkSession

from orelens.functions.clock import DateLike
from orelens.operators import cascades, downtime, outages, runs
from orelens.sources.schemas import DOWNTIME, EQUIPMENT, TELEMETRY
from orelens.sources.store import Store


def downtime_summary(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Aggregate event counts and downtime minutes by machine and event start date."""
    events = Store(spark, location).read(DOWNTIME, day)
    return downtime.downtime_summary(events).orderBy("day", "equipment_id")


def dashboard_downtime(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Aggregate like ``downtime_summary``, but keep null machine IDs and unknown totals."""
    return downtime.dashboard_downtime(Store(spark, location).read(DOWNTIME, day))


def downtime_by_reason(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return the Pareto table of downtime reasons."""
    return downtime.downtime_by_reason(Store(spark, location).read(DOWNTIME, day))


def downtime_split_at_midnight(spark: SparkSession, location: str) -> DataFrame:
    """Split events at midnight to attribute downtime minutes to the day they occurred."""
    return outages.downtime_split_at_midnight(Store(spark, location).read(DOWNTIME))


def merged_outages(spark: SparkSession, location: str) -> DataFrame:
    """Merge duplicate, overlapping and adjacent downtime events into outages."""
    return outages.merge_outages(Store(spark, location).read(DOWNTIME))


def equipment_reliability(spark: SparkSession, location: str) -> DataFrame:
    """Compute repair time, time between outages and availability for each machine."""
    return outages.equipment_reliability(Store(spark, location).read(DOWNTIME))


def status_runs(spark: SparkSession, location: str) -> DataFrame:
    """Derive running and stopped periods from the status signal."""
    return runs.status_runs(Store(spark, location).read(TELEMETRY))


def status_downtime_agreement(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Reconcile status with the downtime log to find unlogged stops and stops logged while running."""
    store = Store(spark, location)
    return outages.status_downtime_agreement(
        store.read(TELEMETRY, day), store.read(DOWNTIME)
    )


def reading_before_downtime(
    spark: SparkSession, location: str, lookback_min: float = 60
) -> DataFrame:
    """Return the last sensor reading before each stop, for fault diagnosis."""
    store = Store(spark, location)
    events = store.read(DOWNTIME)
    readings = store.read(TELEMETRY)
    return outages.reading_before_downtime(events, readings, lookback_min)


def lost_production(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the tons of production lost to logged downtime per machine and day."""
    store = Store(spark, location)
    return outages.lost_production(store.read(DOWNTIME), store.read(TELEMETRY))


def outage_cascades(
    spark: SparkSession, location: str, reach_min: float = 60
) -> DataFrame:
    """Trace each stop to the root stop in its area that triggered it, directly or transitively."""
    store = Store(spark, location)
    return cascades.outage_cascades(
        store.read(DOWNTIME), store.read(EQUIPMENT), reach_min
    )
