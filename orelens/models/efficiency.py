"""Detect sustained shifts in a machine's load-adjusted power consumption."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orelens.functions.clock import day_of, minutes_interval, period_start
from orelens.functions.measures import RATE_SENSORS, has_key
from orelens.functions.numbers import clamp, round_to_tolerance
from orelens.functions.text import normalize_reason
from orelens.models.power import (
    fit_huber_regression,
    predicted_power_kw,
    select_load_points,
)
from orelens.operators.lookups import daily_assays, join_daily
from orelens.operators.outages import is_valid_interval
from orelens.scratch import materialize, materialize_to_parquet

_MIN_HOURS_PER_DAY = 4
_MIN_DAYS_PER_SIDE = 3
# A shift must be at least this multiple of the machine's median absolute day-over-day change.
_NOISE_MULTIPLE = 4
# Day-over-day hardness changes below this are too noisy to estimate the hardness effect from.
_MIN_HARDNESS_STEP = 0.3
# A stop may explain a shift if it ended in the same hour or up to this many hours earlier.
_STOP_LOOKBACK_HOURS = 3


def efficiency_change_points(
    readings: DataFrame,
    assays: DataFrame,
    events: DataFrame,
    min_shift_pct: float = 4.0,
    days_per_side: int = 5,
) -> DataFrame:
    """Return one row per change point in a machine's power, adjusted for load and ore hardness.

    ``before_pct`` and ``after_pct`` are the excess power over the machine's regression line on the
    days before and from ``change_ts``. ``direction`` is "worse" or "better". The longest recently
    ended stop is attached, as it may point to the damage or repair behind the shift.

    Multi-day medians are compared, so a single outlier day or gradual wear is not flagged. The
    analysis runs on hourly means, which limits it to 24 rows per machine and day.
    """
    hourly = _compute_hourly_excess(readings)
    daily = _adjust_for_hardness(hourly, assays)
    shifts = materialize(_find_shifts(daily, min_shift_pct, days_per_side))
    return _attach_stops(_find_change_hour(shifts, hourly), events).select(
        "equipment_id",
        "change_ts",
        F.when(F.col("shift_pct") > 0, "worse").otherwise("better").alias("direction"),
        "before_pct",
        "after_pct",
        "shift_pct",
        "stop.stop_start_ts",
        "stop.stop_reason",
    )


def _compute_hourly_excess(readings: DataFrame) -> DataFrame:
    """Compute the percentage by which power exceeds the Huber fit, per machine and hour."""
    hourly = materialize_to_parquet(
        select_load_points(readings.filter(has_key()))
        .groupBy("equipment_id", period_start("reading_ts", 60).alias("hour_ts"))
        .agg(*(F.avg(sensor).alias(sensor) for sensor in RATE_SENSORS))
        .withColumn("day", day_of("hour_ts"))
    )
    # Centre each day on the machine's mean so that only within-day variation sets the slope.
    # Otherwise a shift that coincides with a load change would bias the fit.
    by_machine = Window.partitionBy("equipment_id")
    by_day = Window.partitionBy("equipment_id", "day")
    centred = hourly.withColumns(
        {
            sensor: F.avg(sensor).over(by_machine)
            + round_to_tolerance(F.col(sensor) - F.avg(sensor).over(by_day))
            for sensor in RATE_SENSORS
        }
    )
    models = fit_huber_regression(
        centred, min_rows=2 * _MIN_DAYS_PER_SIDE * _MIN_HOURS_PER_DAY
    )
    # A machine with constant throughput has no fitted model; its mean power is sufficient.
    expected_kw = F.coalesce(predicted_power_kw(), F.avg("power_kw").over(by_machine))
    return hourly.join(models, "equipment_id", "left").select(
        "equipment_id",
        "hour_ts",
        "day",
        (100 * F.try_divide("power_kw", expected_kw) - 100).alias("excess_pct"),
    )


def _adjust_for_hardness(hourly: DataFrame, assays: DataFrame) -> DataFrame:
    """Compute daily ``level_pct``: excess power minus the ore hardness effect, ``ore_pct``.

    The effect is estimated from day-over-day differences, since a shift distorts only one of them.
    """
    by_machine = Window.partitionBy("equipment_id")
    hardness = F.col("bond_work_index_kwhpt")

    def daily_diff(value: Column) -> Column:
        return value - F.lag(value).over(by_machine.orderBy("day"))

    daily = (
        hourly.groupBy("equipment_id", "day")
        .agg(
            F.median("excess_pct").alias("excess_pct"),
            F.count("excess_pct").alias("hours"),
        )
        .filter(F.col("hours") >= _MIN_HOURS_PER_DAY)
    )
    response = F.try_divide(daily_diff(F.col("excess_pct")), daily_diff(hardness))
    ore_effect = F.median("response").over(by_machine) * (
        hardness - F.avg(hardness).over(by_machine)
    )
    return (
        join_daily(daily, daily_assays(assays))
        .withColumn(
            "response",
            F.when(F.abs(daily_diff(hardness)) >= _MIN_HARDNESS_STEP, response),
        )
        .withColumn("ore_pct", F.coalesce(ore_effect, F.lit(0.0)))
        .withColumn("level_pct", F.col("excess_pct") - F.col("ore_pct"))
        .withColumn("step_pct", F.abs(daily_diff(F.col("level_pct"))))
        .withColumn("noise_pct", F.median("step_pct").over(by_machine))
    )


def _find_shifts(
    daily: DataFrame, min_shift_pct: float, days_per_side: int
) -> DataFrame:
    """Detect level shifts. ``around`` holds the day before each new level and its first day."""
    ordered_window = Window.partitionBy("equipment_id").orderBy("day")
    before_window = ordered_window.rowsBetween(-days_per_side, -1)
    after_window = ordered_window.rowsBetween(0, days_per_side - 1)
    centred_window = ordered_window.rowsBetween(1 - days_per_side, days_per_side - 1)

    def median_level(window: WindowSpec) -> Column:
        has_enough_days = F.count("*").over(window) >= _MIN_DAYS_PER_SIDE
        return F.when(has_enough_days, F.percentile("level_pct", 0.5).over(window))

    # The difference in medians plateaus around a shift; the difference in means peaks on its day.
    mean_diff = F.avg("level_pct").over(after_window) - F.avg("level_pct").over(
        before_window
    )
    current_day = F.struct("day", "ore_pct")
    threshold = F.greatest(F.lit(min_shift_pct), _NOISE_MULTIPLE * F.col("noise_pct"))
    shift_score = F.when(
        F.abs("shift_pct") >= threshold,
        F.struct(F.col("contrast") * F.signum("shift_pct"), "day"),
    )
    return (
        daily.withColumns(
            {
                "before_pct": median_level(before_window),
                "after_pct": median_level(after_window),
                "contrast": mean_diff,
                "around": F.array(F.lag(current_day).over(ordered_window), current_day),
            }
        )
        .withColumn("shift_pct", F.col("after_pct") - F.col("before_pct"))
        .withColumn("is_shift", shift_score == F.max(shift_score).over(centred_window))
        .filter("is_shift")
        .select("equipment_id", "around", "before_pct", "after_pct", "shift_pct")
    )


def _find_change_hour(shifts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add ``change_ts``: the hour in ``around`` maximizing cumulative evidence of the new level."""
    midpoint = (F.col("before_pct") + F.col("after_pct")) / 2
    scaled_deviation = (F.col("excess_pct") - F.col("ore_pct") - midpoint) / F.col(
        "shift_pct"
    )
    reverse_window = Window.partitionBy(*shifts.columns).orderBy(F.desc("hour_ts"))
    return (
        shifts.select("*", F.inline("around"))
        .join(hourly, ["equipment_id", "day"])
        .withColumn(
            "evidence", F.sum(clamp(scaled_deviation, -0.5, 0.5)).over(reverse_window)
        )
        .groupBy(*shifts.columns)
        .agg(F.max_by("hour_ts", F.struct("evidence", "hour_ts")).alias("change_ts"))
        .drop("around")
    )


def _attach_stops(change_points: DataFrame, events: DataFrame) -> DataFrame:
    stop = F.struct(
        F.col("end_ts") - F.col("start_ts"),
        F.col("start_ts").alias("stop_start_ts"),
        normalize_reason("reason").alias("stop_reason"),
    )
    longest_stop_per_hour = (
        events.filter(is_valid_interval())
        .groupBy("equipment_id", period_start("end_ts", 60).alias("hour_ts"))
        .agg(F.max(stop).alias("stop"))
    )
    change_ts = F.col("change_ts")
    lookback = minutes_interval(60 * _STOP_LOOKBACK_HOURS)
    lookback_hours = F.sequence(change_ts - lookback, change_ts, minutes_interval(60))
    return (
        change_points.withColumn("hour_ts", F.explode(lookback_hours))
        .join(longest_stop_per_hour, ["equipment_id", "hour_ts"], "left")
        .groupBy(*change_points.columns)
        .agg(F.max("stop").alias("stop"))
    )
