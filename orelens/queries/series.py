"""Time series queries for charts and downstream analysis."""

from pyspark.sql import DataFrame, SparkSession

from orelens.functions.clock import DateLike
from orelens.operators import series
from orelens.operators.selection import busiest_machine_day, filter_by_machine
from orelens.sources.schemas import EQUIPMENT, TELEMETRY
from orelens.sources.store import Store


def fetch_timeseries(
    spark: SparkSession,
    location: str,
    day: DateLike | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Return one machine's time-ordered readings for a day, with tons, kWh and rolling kWh per ton.

    If ``day`` or ``machine`` is omitted, it defaults to the value with the most readings.
    """
    store = Store(spark, location)
    readings = filter_by_machine(store.read(TELEMETRY, day), machine)
    if (day is None or machine is None) and (
        busiest := busiest_machine_day(readings).first()
    ):
        readings = filter_by_machine(
            store.read(TELEMETRY, busiest.day), busiest.equipment_id
        )
    return series.report_series(readings).drop("day").orderBy(*series.SERIES_ORDER)


def dashboard_timeseries(
    spark: SparkSession,
    location: str,
    day: DateLike | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Return the dashboard series for registered machines, with optional day and machine filters."""
    store = Store(spark, location)
    readings = filter_by_machine(store.read(TELEMETRY, day), machine)
    return series.dashboard_series(readings, store.read(EQUIPMENT))


def rolling_hour_energy(spark: SparkSession, location: str) -> DataFrame:
    """Compute energy per ton over a rolling hour, unaffected by gaps, sampling rate or midnight."""
    return series.rolling_hour_energy(Store(spark, location).read(TELEMETRY))


def time_weighted_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily tons and energy, time-weighted to avoid overcounting fast or irregular loggers."""
    return series.time_weighted_totals(Store(spark, location).read(TELEMETRY))


def resample_five_minutes(spark: SparkSession, location: str) -> DataFrame:
    """Resample each machine's throughput and power to regular five-minute intervals."""
    return series.resample_five_minutes(Store(spark, location).read(TELEMETRY))


def chart_downsample(
    spark: SparkSession, location: str, machine: str | None = None
) -> DataFrame:
    """Downsample throughput and power to four points per hour, preserving minima and maxima."""
    return series.downsample_for_chart(
        filter_by_machine(Store(spark, location).read(TELEMETRY), machine)
    )
