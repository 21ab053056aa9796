"""Time series per machine: rolling energy per ton, regular grids and chart data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelens.functions.clock import (
    day_of,
    start_of_day,
    minutes_interval,
    minutes_between,
    period_start,
)
from orelens.functions.measures import (
    MACHINE_KEY,
    MACHINE_DAY_KEY,
    RATE_SENSORS,
    READING_KEY,
    READING_MINUTES,
    has_key,
    is_valid,
    per_reading,
    specific_energy,
    valid_or_null,
)
from orelens.functions.numbers import finite, null_to_false
from orelens.operators.moments import apply_per_machine_timeline
from orelens.operators.ordered import Scan, lead, apply_per_group, rolling
from orelens.operators.selection import filter_registered, explode_sensors
from orelens.operators.skew import apply_with_single_shuffle
from orelens.operators.sliding import split_coarse_fine, sliding_sums

SERIES_ORDER = ("reading_ts", *RATE_SENSORS, "status")
ROLLING_ROWS = 12
DASHBOARD_MIN_VALUES = 3


def with_interval_quantities(readings: DataFrame) -> DataFrame:
    """The readings' rates, with the tons and kWh that each stands for."""
    rates = readings.select(
        *READING_KEY, *(finite(rate).alias(rate) for rate in RATE_SENSORS), "status"
    )
    return rates.select("*", *_interval_quantities())


def rolling_totals(
    readings: DataFrame,
    window_rows: int = ROLLING_ROWS,
    min_values: int = 1,
    register: DataFrame | None = None,
) -> DataFrame:
    """Each reading with ``roll_tons`` and ``roll_kwh`` over its machine's last rows of that day.

    The window counts rows, so it stretches over gaps. A sum is null with fewer than ``min_values``
    values. Readings that share a time are ordered by their values, which makes the result stable.
    With a ``register``, only its machines are kept.
    """

    def roll(rows: DataFrame, scan: Scan) -> DataFrame:
        windows = {
            f"{rate}_{aggregate.__name__}": rolling(aggregate(rate), window_rows)
            for rate in RATE_SENSORS
            for aggregate in (F.sum, F.count)
        }
        return scan(rows, MACHINE_DAY_KEY, SERIES_ORDER, **windows)

    def total(rate: str, name: str) -> Column:
        # Scaling after adding lets rates that cancel give exactly zero.
        enough = F.col(f"{rate}_count") >= min_values if min_values > 1 else F.lit(True)
        return F.when(enough, per_reading(f"{rate}_sum")).alias(name)

    series = with_interval_quantities(readings.filter(has_key()))
    series = series.select(day_of("reading_ts").alias("day"), "*").drop("tons", "kwh")
    chosen = series if register is None else filter_registered(series, register)
    totals = total("throughput_tph", "roll_tons"), total("power_kw", "roll_kwh")
    rolled = apply_per_group(chosen, MACHINE_DAY_KEY, roll, sized_by=series)
    return rolled.select(*series.columns, *_interval_quantities(), *totals)


def report_series(readings: DataFrame, register: DataFrame | None = None) -> DataFrame:
    """The series of the batch report, whose rolling figure starts with a day's first reading."""
    return _with_energy_per_ton(
        rolling_totals(readings, register=register), "roll_spec_energy_kwhpt"
    )


def dashboard_series(
    readings: DataFrame, register: DataFrame | None = None
) -> DataFrame:
    """The series of the dashboard, whose rolling figure waits for three values."""
    totals = rolling_totals(
        readings, min_values=DASHBOARD_MIN_VALUES, register=register
    )
    return _with_energy_per_ton(totals, "roll_kwhpt")


def rolling_hour_energy(readings: DataFrame) -> DataFrame:
    """Mean throughput, mean power and energy per ton over the clock hour up to each reading."""
    values = {"samples": F.lit(1), "loaded": (F.col("throughput_tph") > 0).cast("int")}
    values["tph"], values["tph_fine"] = split_coarse_fine("throughput_tph")
    values["kw"], values["kw_fine"] = split_coarse_fine("power_kw")
    used = readings.filter(has_key() & is_valid(*RATE_SENSORS)).select(
        *READING_KEY, *RATE_SENSORS
    )
    return (
        sliding_sums(used, timedelta(hours=1), values, include_now=True)
        .selectExpr(
            "equipment_id",
            "reading_ts",
            "samples",
            "if(loaded = 0, 0, tph + tph_fine) / samples AS avg_tph",
            "(kw + kw_fine) / samples AS avg_kw",
        )
        .withColumn("roll_kwhpt", specific_energy("avg_kw", "avg_tph"))
    )


def time_weighted_totals(readings: DataFrame) -> DataFrame:
    """Daily tons and energy where a sample lasts until the next one, but five minutes at most."""

    def weigh(samples: DataFrame, scan: Scan) -> DataFrame:
        until_next = minutes_between("reading_ts", "next_ts")
        return (
            scan(samples, MACHINE_KEY, ["reading_ts"], next_ts=lead("reading_ts"))
            .withColumn("hours", F.least(until_next, F.lit(READING_MINUTES)) / 60)
            .groupBy(day_of("reading_ts").alias("day"), "equipment_id")
            .agg(
                F.sum("hours").alias("covered_hours"),
                F.sum(F.col("throughput_tph") * F.col("hours")).alias("total_tons"),
                F.sum(F.col("power_kw") * F.col("hours")).alias("total_kwh"),
            )
        )

    means = [F.avg(valid_or_null(rate)).alias(rate) for rate in RATE_SENSORS]
    return apply_per_machine_timeline(
        readings.filter(has_key()).select(*READING_KEY, *RATE_SENSORS), means, weigh
    )


def resample_five_minutes(readings: DataFrame, max_fill_slots: int = 6) -> DataFrame:
    """All 288 slots of every day on which a machine reported, with short gaps bridged.

    Each slot that has readings also produces the empty slots after it, and a day's first slot the
    ones before it. The window sees at most 288 rows per machine and day, and no grid is joined.
    """
    own_ts = F.col("own_ts")
    slot_ts = F.col("slot_ts")
    step = minutes_interval(READING_MINUTES)

    def source(rate: str) -> Column:
        nearest = F.coalesce(
            F.when(slot_ts >= own_ts, F.col(f"own_{rate}")), f"earlier_{rate}"
        )
        return F.when(nearest["at"] >= slot_ts - step * max_fill_slots, nearest)

    slots = apply_with_single_shuffle(
        readings.filter(has_key()), MACHINE_KEY, _occupied_slots
    )
    grid = slots.withColumn("slot_ts", F.explode(F.sequence("from_ts", "to_ts", step)))
    return grid.withColumns(
        {f"source_{rate}": source(rate) for rate in RATE_SENSORS}
    ).select(
        "equipment_id",
        "slot_ts",
        F.when(slot_ts == own_ts, F.col("rows")).otherwise(0).alias("readings"),
        *(F.col(f"source_{rate}.value").alias(rate) for rate in RATE_SENSORS),
        null_to_false(
            F.least(*(f"source_{rate}.at" for rate in RATE_SENSORS)) < slot_ts
        ).alias("is_filled"),
    )


def downsample_for_chart(readings: DataFrame, period_min: int = 60) -> DataFrame:
    """The first, last, least and greatest reading of each hour, which keep a chart's outline."""
    time = F.col("reading_ts")
    time_reversed = F.col("hour_ts") - F.col("reading_ts")

    def outline(rate: str) -> Column:
        value = finite(rate)

        def pair(first: Column, second: Column) -> Column:
            return F.when(
                value.isNotNull(), F.struct(first.alias("by"), second.alias("then"))
            )

        return F.struct(
            F.count(value).alias("samples"),
            F.max(pair(time_reversed, value))["then"].alias("first_value"),
            F.max(pair(time, value))["then"].alias("last_value"),
            F.min(value).alias("min_value"),
            F.min(pair(value, time))["then"].alias("min_ts"),
            F.max(value).alias("max_value"),
            F.min(pair(-value, time))["then"].alias("max_ts"),
        ).alias(rate)

    return (
        readings.filter(has_key())
        .withColumn("hour_ts", period_start("reading_ts", period_min))
        .groupBy("equipment_id", "hour_ts")
        .agg(*map(outline, RATE_SENSORS))
        .select(
            "equipment_id",
            explode_sensors(RATE_SENSORS, lambda rate: ["hour_ts", f"{rate}.*"]),
        )
        .filter(F.col("samples") > 0)
    )


def _occupied_slots(readings: DataFrame) -> DataFrame:
    """Each slot with readings: its means, the last ones before it, and the slots that it covers."""
    own_ts, day = F.col("own_ts"), day_of("own_ts")
    in_order = Window.partitionBy("equipment_id").orderBy("own_ts")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    continues_day = day_of(F.lag("own_ts").over(in_order)) == day
    next_ts = F.least(F.lead("own_ts").over(in_order), start_of_day(F.date_add(day, 1)))

    def dated_mean(rate: str) -> Column:
        mean = F.avg(valid_or_null(rate))
        return F.when(
            mean.isNotNull(), F.struct(own_ts.alias("at"), mean.alias("value"))
        )

    return (
        readings.withColumn("own_ts", period_start("reading_ts", READING_MINUTES))
        .groupBy("equipment_id", "own_ts")
        .agg(
            F.count("*").alias("rows"),
            *(dated_mean(r).alias(f"own_{r}") for r in RATE_SENSORS),
        )
        .select(
            "*",
            F.when(continues_day, own_ts).otherwise(start_of_day(day)).alias("from_ts"),
            (next_ts - minutes_interval(READING_MINUTES)).alias("to_ts"),
            *(
                F.last_value(f"own_{r}", True).over(earlier).alias(f"earlier_{r}")
                for r in RATE_SENSORS
            ),
        )
    )


def _interval_quantities() -> tuple[Column, Column]:
    return per_reading("throughput_tph").alias("tons"), per_reading("power_kw").alias(
        "kwh"
    )


def _with_energy_per_ton(totals: DataFrame, name: str) -> DataFrame:
    ratio = specific_energy("roll_kwh", "roll_tons")
    return totals.withColumn(name, ratio).drop("roll_tons", "roll_kwh")
