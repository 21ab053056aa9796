"""What production cost and yielded: readings combined with power prices and the lab's assays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelens.functions.clock import day_of, period_start
from orelens.functions.measures import has_key, is_running, is_valid
from orelens.functions.numbers import FLOAT_TOLERANCE
from orelens.operators.downtime import downtime_summary
from orelens.operators.kpis import machine_days
from orelens.operators.lookups import (
    daily_assays,
    daily_prices,
    join_daily,
    join_latest_price,
    deduplicate_equipment,
)

KWH_PER_MWH = 1000
DEMAND_PERIOD_MIN = 15


def energy_cost_daily(readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Electricity cost per machine and day, at the last price known on that day."""
    cost = F.col("total_kwh") / KWH_PER_MWH * F.col("usd_per_mwh")
    return join_latest_price(machine_days(readings), prices).select(
        "day",
        "equipment_id",
        "total_tons",
        "total_kwh",
        "price_date",
        "usd_per_mwh",
        cost.alias("cost_usd"),
        F.try_divide(cost, "total_tons").alias("usd_per_ton"),
    )


def contained_metal_daily(readings: DataFrame, assays: DataFrame) -> DataFrame:
    """Dry tons and metal per machine and day. The lab gives moisture as a fraction, grade in %."""
    dry_tons = F.col("total_tons") * (1 - F.col("moisture_pct"))
    return join_daily(machine_days(readings), daily_assays(assays)).select(
        "day",
        "equipment_id",
        F.col("total_tons").alias("wet_tons"),
        "moisture_pct",
        "ore_grade_pct",
        dry_tons.alias("dry_tons"),
        (dry_tons * F.col("ore_grade_pct") / 100).alias("metal_tons"),
    )


def peak_demand(readings: DataFrame) -> DataFrame:
    """Each area's greatest quarter-hour demand of the day, and its load factor.

    Demand adds up the machines' mean power, so a fast logger weighs no more than a slow one.
    """
    demands = (
        readings.filter(has_key() & F.col("area").isNotNull() & is_valid("power_kw"))
        .withColumn("quarter", period_start("reading_ts", DEMAND_PERIOD_MIN))
        .groupBy("area", "quarter", "equipment_id")
        .agg(F.avg("power_kw").alias("machine_kw"))
        .groupBy("area", "quarter")
        .agg(F.sum("machine_kw").alias("demand_kw"))
        .withColumn("day", day_of("quarter"))
    )
    peak = F.max("demand_kw").over(Window.partitionBy("day", "area"))
    return (
        demands.withColumn("at_peak", peak - F.col("demand_kw") <= FLOAT_TOLERANCE)
        .groupBy("day", "area")
        .agg(
            F.count("*").alias("quarters"),
            F.avg("demand_kw").alias("avg_kw"),
            F.max("demand_kw").alias("peak_kw"),
            F.min(F.when(F.col("at_peak"), F.col("quarter"))).alias("peak_ts"),
        )
        .withColumn("load_factor", F.try_divide("avg_kw", "peak_kw"))
    )


def hardness_energy_correlation(
    readings: DataFrame, assays: DataFrame, min_days: int = 3
) -> DataFrame:
    """Correlation and slope of each machine's daily energy per ton on the day's ore hardness."""
    energy = "specific_energy_kwhpt"
    hardness = "bond_work_index_kwhpt"
    days = machine_days(
        readings.filter(is_running() & is_valid("throughput_tph", "power_kw"))
    )
    both_vary = (_value_range(energy) >= FLOAT_TOLERANCE) & (
        _value_range(hardness) >= FLOAT_TOLERANCE
    )
    covariance = F.covar_pop(energy, hardness)
    correlation = F.try_divide(
        covariance, F.stddev_pop(energy) * F.stddev_pop(hardness)
    )
    return (
        join_daily(days, daily_assays(assays), "inner")
        .dropna(subset=[energy, hardness])
        .groupBy("equipment_id")
        .agg(
            F.count("*").alias("paired_days"),
            F.when(both_vary, correlation).alias("correlation"),
            F.when(both_vary, F.try_divide(covariance, F.var_pop(hardness))).alias(
                "slope"
            ),
        )
        .filter(F.col("paired_days") >= min_days)
    )


def build_equipment_day_mart(
    readings: DataFrame,
    events: DataFrame,
    equipment: DataFrame,
    assays: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """One wide row per machine and day that has readings or downtime."""
    facts = (
        machine_days(readings)
        .join(downtime_summary(events), ["day", "equipment_id"], "full")
        .fillna(0, ["readings", "events", "total_downtime_min"])
        .join(deduplicate_equipment(equipment), "equipment_id", "left")
    )
    return join_daily(
        join_daily(facts, daily_assays(assays)), daily_prices(prices)
    ).select(
        "day",
        "equipment_id",
        "area",
        "nameplate_tph",
        "readings",
        "utilization_pct",
        "total_tons",
        "total_kwh",
        F.col("events").alias("downtime_count"),
        F.col("total_downtime_min").alias("downtime_min"),
        "ore_grade_pct",
        "usd_per_mwh",
    )


def _value_range(name: str) -> Column:
    return F.max(name) - F.min(name)
