"""Machine and fleet KPI queries.

Queries that accept a ``day`` read only that day's partition, or all days if it is omitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.functions.clock import DateLike
from orelens.operators import kpis, production, selection, targets
from orelens.sources.schemas import ASSAYS, BENCHMARKS, EQUIPMENT, PRICES, TELEMETRY
from orelens.sources.store import Store


def available_days(spark: SparkSession, location: str) -> DataFrame:
    """List the days available for reporting in order, flagging the latest one."""
    return selection.mark_latest(Store(spark, location).days(TELEMETRY)).orderBy("day")


def latest_day(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest day with telemetry, which reports use by default."""
    return Store(spark, location).days(TELEMETRY).agg(F.max("day").alias("day"))


def list_equipment(spark: SparkSession, location: str) -> DataFrame:
    """Return the sorted list of machines that reports offer by default."""
    return selection.list_equipment(Store(spark, location).read(EQUIPMENT))


def daily_kpis(
    spark: SparkSession,
    location: str,
    day: DateLike | None = None,
    keep_unbenchmarked: bool = False,
) -> DataFrame:
    """Compute daily utilization, tons, energy and the two target flags for each machine."""
    store = Store(spark, location)
    kpis_df = kpis.daily_kpis(
        store.read(TELEMETRY, day), store.read(BENCHMARKS), keep_unbenchmarked
    )
    return kpis_df.orderBy("day", "equipment_id")


def equipment_kpis(
    spark: SparkSession,
    location: str,
    day: DateLike | None = None,
    machines: Sequence[str] | None = None,
) -> DataFrame:
    """Return daily KPIs and thresholds for all registered machines or the selected ones."""
    store = Store(spark, location)
    readings = selection.filter_by_machines(store.read(TELEMETRY, day), machines)
    return kpis.equipment_kpis(readings, store.read(EQUIPMENT), store.read(BENCHMARKS))


def fleet_metrics(
    spark: SparkSession,
    location: str,
    day: DateLike | None = None,
    machines: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the daily machine count, mean utilization, total tons and mean energy per ton."""
    return kpis.fleet_metrics(equipment_kpis(spark, location, day, machines))


def shift_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Compute machine KPIs per day shift (06:00 to 18:00) and night shift."""
    return kpis.shift_kpis(Store(spark, location).read(TELEMETRY))


def area_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up weekly production and energy by machine, area and fleet, with a grand total."""
    return kpis.area_rollup(Store(spark, location).read(TELEMETRY))


def kpi_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compare daily output and energy per ton with the previous day and the trailing week."""
    return kpis.kpi_trend(Store(spark, location).read(TELEMETRY))


def utilization_against_target(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Compare each machine's utilization and load with its targets."""
    store = Store(spark, location)
    return targets.utilization_against_target(
        store.read(TELEMETRY, day), store.read(BENCHMARKS), store.read(EQUIPMENT)
    )


def equipment_effectiveness(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Compute availability times performance per machine and day, with both losses and a rank."""
    store = Store(spark, location)
    return targets.equipment_effectiveness(
        store.read(TELEMETRY, day), store.read(EQUIPMENT)
    )


def worst_energy_ranking(
    spark: SparkSession, location: str, day: DateLike | None = None, top: int = 10
) -> DataFrame:
    """Return each day's top machines by excess energy use, to prioritize investigation."""
    store = Store(spark, location)
    return targets.worst_energy_ranking(
        store.read(TELEMETRY, day), store.read(BENCHMARKS), top
    )


def target_miss_streaks(
    spark: SparkSession, location: str, min_days: int = 2
) -> DataFrame:
    """Find machines below their minimum throughput for at least ``min_days`` consecutive days."""
    store = Store(spark, location)
    return targets.target_miss_streaks(
        store.read(TELEMETRY), store.read(BENCHMARKS), min_days
    )


def energy_cost_daily(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Compute each machine's daily electricity cost, in total and per ton."""
    store = Store(spark, location)
    return production.energy_cost_daily(store.read(TELEMETRY, day), store.read(PRICES))


def contained_metal_daily(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Compute the dry ore and contained metal processed per machine and day."""
    store = Store(spark, location)
    return production.contained_metal_daily(
        store.read(TELEMETRY, day), store.read(ASSAYS)
    )


def peak_demand(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Compute each area's daily peak power and load factor, which determine demand charges."""
    return production.peak_demand(Store(spark, location).read(TELEMETRY, day))


def hardness_energy_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Compute the correlation between ore hardness and energy per ton for each machine."""
    store = Store(spark, location)
    return production.hardness_energy_correlation(
        store.read(TELEMETRY), store.read(ASSAYS)
    )
