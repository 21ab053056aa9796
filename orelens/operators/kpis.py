"""Utilization, tons and energy per machine, day, shift, area and fleet.

Every reading counts, also repeated, stopped and out-of-range ones, and stands for five minutes.
Readings are reduced to one row per machine and day before any join, so no join sees a busy
machine's volume.

The three daily tables look alike but serve different readers:

====================  ===============  ==================  =================
                      ``daily_kpis``   ``equipment_kpis``  ``daily_summary``
====================  ===============  ==================  =================
no thresholds         left out         kept                kept
not in the register   kept             left out            kept
no machine id         left out         left out            kept as one row
total without values  0                null                null
====================  ===============  ==================  =================
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelens.functions.clock import day_of, minutes_interval
from orelens.functions.measures import (
    has_key,
    is_running,
    per_reading,
    specific_energy,
    total_kwh,
    total_tons,
    utilization_pct,
)
from orelens.functions.numbers import finite, null_to_false, percent, sum_or_zero
from orelens.functions.text import format_two_decimals

THRESHOLDS = ("min_throughput_tph", "max_specific_energy_kwhpt")
HEADER_METRICS = ("avg_utilization_pct", "total_tons", "avg_specific_energy_kwhpt")
DAY_SHIFT_START_HOUR = 6
SHIFT_HOURS = 12


def aggregate_readings(readings: DataFrame, *groups: Column | str) -> DataFrame:
    """All basic measures per group. Spark computes only those that the caller goes on to use."""
    totals = readings.groupBy(*groups).agg(
        F.count("*").alias("readings"),
        utilization_pct().alias("utilization_pct"),
        F.avg(finite("throughput_tph")).alias("avg_tph"),
        total_tons().alias("total_tons"),
        total_kwh().alias("total_kwh"),
    )
    return totals.withColumn(
        "specific_energy_kwhpt", specific_energy("total_kwh", "total_tons")
    )


def machine_days(readings: DataFrame) -> DataFrame:
    """The basic measures per day and machine, for readings that have both."""
    return aggregate_readings(
        readings.filter(has_key()), day_of("reading_ts").alias("day"), "equipment_id"
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """As ``machine_days``, but readings without a machine form a row of their own."""
    timed = readings.filter(F.col("reading_ts").isNotNull())
    return aggregate_readings(timed, day_of("reading_ts").alias("day"), "equipment_id")


def daily_summary(readings: DataFrame) -> DataFrame:
    """Mean throughput, tons, energy and energy per ton of every machine and day."""
    return daily_totals(readings).drop("readings", "utilization_pct")


def with_thresholds(
    days: DataFrame, benchmarks: DataFrame, keep_unbenchmarked: bool
) -> DataFrame:
    """One row per machine day and distinct threshold pair of its machine.

    A pair that is listed twice doubles the totals, just as if each reading had been joined to each
    benchmark row. The inflated figure is what gives a repeated benchmark away.
    """
    pairs = benchmarks.groupBy(
        "equipment_id", *(finite(name).alias(name) for name in THRESHOLDS)
    )
    pairs = pairs.agg(F.count("*").alias("copies"))
    if keep_unbenchmarked:
        paired = days.join(pairs, "equipment_id", "left").fillna({"copies": 1})
    else:
        paired = days.join(pairs.dropna(), "equipment_id")
    totals = {
        name: F.col(name) * F.col("copies") for name in ("total_tons", "total_kwh")
    }
    return paired.withColumns(totals).drop("copies")


def target_flags() -> list[Column]:
    """Whether a row of ``with_thresholds`` meets each threshold; false when that is unknown."""
    fast_enough = F.col("avg_tph") >= F.col("min_throughput_tph")
    lean_enough = F.col("specific_energy_kwhpt") <= F.col("max_specific_energy_kwhpt")
    return [
        null_to_false(fast_enough).alias("meets_min_throughput"),
        null_to_false(lean_enough).alias("meets_max_specific_energy"),
    ]


def compare_with_targets(
    days: DataFrame, benchmarks: DataFrame, keep_unbenchmarked: bool = False
) -> DataFrame:
    """Turn rows of ``machine_days`` into the daily KPI table."""
    return (
        with_thresholds(days, benchmarks, keep_unbenchmarked)
        .fillna(0.0, ["total_tons", "total_kwh"])
        .withColumn("specific_energy_kwhpt", specific_energy("total_kwh", "total_tons"))
        .select(
            "day",
            "equipment_id",
            "utilization_pct",
            F.col("total_tons").alias("total_tonnage_t"),
            F.col("total_kwh").alias("total_energy_kwh"),
            "specific_energy_kwhpt",
            F.col("avg_tph").alias("avg_throughput_tph"),
            *target_flags(),
        )
    )


def daily_kpis(
    readings: DataFrame, benchmarks: DataFrame, keep_unbenchmarked: bool = False
) -> DataFrame:
    """Each machine's daily figures and whether they meet its two thresholds."""
    return compare_with_targets(machine_days(readings), benchmarks, keep_unbenchmarked)


def equipment_kpis(
    readings: DataFrame, equipment: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Daily figures of the registered machines beside their thresholds, if they have any."""
    days = machine_days(readings).join(equipment, "equipment_id", "left_semi")
    return with_thresholds(days, benchmarks, keep_unbenchmarked=True).select(
        "day",
        "equipment_id",
        "avg_tph",
        "total_tons",
        "total_kwh",
        "utilization_pct",
        *THRESHOLDS,
        "specific_energy_kwhpt",
    )


def fleet_metrics(kpis: DataFrame, by: Sequence[str] = ("day",)) -> DataFrame:
    """The headline over rows of ``equipment_kpis``. Every machine weighs the same in the means."""
    return kpis.groupBy(*by).agg(
        F.count("*").alias("equipment_count"),
        F.avg("utilization_pct").alias("avg_utilization_pct"),
        sum_or_zero("total_tons").alias("total_tons"),
        F.avg("specific_energy_kwhpt").alias("avg_specific_energy_kwhpt"),
    )


def header_metrics(kpis: DataFrame) -> DataFrame:
    """The fleet metrics, each figure also as ``<name>_text`` with two decimals."""
    texts = {f"{name}_text": format_two_decimals(name) for name in HEADER_METRICS}
    return fleet_metrics(kpis).withColumns(texts)


def shift_kpis(readings: DataFrame) -> DataFrame:
    """Figures per machine and twelve-hour shift. A night shift bears the date on which it began."""
    shift_clock = F.col("reading_ts") - minutes_interval(60 * DAY_SHIFT_START_HOUR)
    return aggregate_readings(
        readings.filter(has_key()),
        day_of(shift_clock).alias("shift_date"),
        F.when(F.hour(shift_clock) < SHIFT_HOURS, "day")
        .otherwise("night")
        .alias("shift_name"),
        "equipment_id",
    ).drop("avg_tph")


def area_rollup(readings: DataFrame) -> DataFrame:
    """Weekly figures per machine, with subtotals per area and week and a grand total.

    The rollup runs on weekly machine totals, so each reading is aggregated once, not four times.
    """
    day = day_of("reading_ts")
    machine_weeks = (
        readings.filter(F.col("reading_ts").isNotNull())
        .groupBy(
            F.date_sub(day, F.weekday(day)).alias("week_start"), "area", "equipment_id"
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_running()).alias("running"),
            F.sum(finite("throughput_tph")).alias("tph"),
            F.sum(finite("power_kw")).alias("kw"),
        )
        .withColumn("machine", F.col("equipment_id"))
    )
    levels = F.lit(["machine", "area", "week", "total"])
    return (
        machine_weeks.rollup("week_start", "area", "equipment_id")
        .agg(
            F.bit_count(F.grouping_id()).alias("rolled_up"),
            F.count_distinct("machine").alias("machines"),
            *(F.sum(name).alias(name) for name in ("rows", "running", "tph", "kw")),
        )
        .filter(F.col("rows") > 0)
        .select(
            levels[F.col("rolled_up")].alias("level"),
            "week_start",
            "area",
            "equipment_id",
            F.col("rows").alias("readings"),
            "machines",
            percent("running", "rows").alias("utilization_pct"),
            per_reading("tph").alias("total_tons"),
            per_reading("kw").alias("total_kwh"),
            specific_energy("kw", "tph").alias("specific_energy_kwhpt"),
        )
    )


def kpi_trend(readings: DataFrame) -> DataFrame:
    """Each machine day beside the calendar day before and the seven days that end with it."""
    by_day = Window.partitionBy("equipment_id").orderBy(F.unix_date("day"))
    day_before = by_day.rangeBetween(-1, -1)
    week = by_day.rangeBetween(-6, 0)
    week_tons = F.sum("total_tons").over(week)
    return machine_days(readings).select(
        "day",
        "equipment_id",
        "total_tons",
        "total_kwh",
        F.col("specific_energy_kwhpt").alias("day_kwhpt"),
        F.max("total_tons").over(day_before).alias("previous_day_tons"),
        F.count("*").over(week).alias("week_days"),
        week_tons.alias("week_tons"),
        specific_energy(F.sum("total_kwh").over(week), week_tons).alias("week_kwhpt"),
    )
