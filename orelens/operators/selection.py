"""Helpers for filtering by day or machine and for unpivoting sensor values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.clock import DateLike, day_of
from orelens.functions.measures import has_key
from orelens.functions.numbers import finite, named, nan_to_null
from orelens.functions.text import parse_date
from orelens.operators.skew import join_stored_table
from orelens.scratch import materialize

# Sentinel used when there is no latest day. Like any invalid date, it matches no rows.
NO_DAY = ""


def mark_latest(days: DataFrame) -> DataFrame:
    """Add an ``is_latest`` flag marking the most recent day in a table of distinct days."""
    days = materialize(days)
    return days.withColumn("is_latest", F.col("day") == days.agg(F.max("day")).scalar())


def busiest_machine_day(readings: DataFrame) -> DataFrame:
    """Return the machine-day with the most readings, breaking ties by earliest day, then ID."""
    return (
        readings.filter(has_key())
        .groupBy(day_of("reading_ts").alias("day"), "equipment_id")
        .count()
        .orderBy(F.desc("count"), "day", "equipment_id")
        .limit(1)
    )


def list_equipment(equipment: DataFrame) -> DataFrame:
    return equipment.select("equipment_id", "area").orderBy("equipment_id")


def filter_by_day(df: DataFrame, day: DateLike | None) -> DataFrame:
    """Filter to the given ``day``. None keeps all rows; an invalid date matches no rows."""
    return df if day is None else df.filter(F.col("day") == parse_date(F.lit(str(day))))


def filter_by_machine(df: DataFrame, equipment_id: str | None) -> DataFrame:
    """Filter to the given machine. None keeps all rows."""
    return (
        df if equipment_id is None else df.filter(F.col("equipment_id") == equipment_id)
    )


def filter_by_machines(df: DataFrame, equipment_ids: Sequence[str] | None) -> DataFrame:
    """Filter to the given machines. None keeps all rows; an empty list matches no rows."""
    return (
        df
        if equipment_ids is None
        else df.filter(F.col("equipment_id").isin(list(equipment_ids)))
    )


def filter_registered(df: DataFrame, equipment: DataFrame) -> DataFrame:
    """Filter to machines in the equipment table. Hot keys stay distributed across tasks."""
    return join_stored_table(
        df, equipment.select("equipment_id"), "equipment_id", "semi"
    )


def filter_unregistered(df: DataFrame, equipment: DataFrame) -> DataFrame:
    return join_stored_table(
        df, equipment.select("equipment_id"), "equipment_id", "anti"
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns({name: nan_to_null(named(name)) for name in double_cols})


def explode_sensors(
    sensors: Sequence[str], fields_fn: Callable[[str], Sequence[Column | str]]
) -> Column:
    """Build a generator that emits one row per sensor: its name as ``sensor``, then its fields."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(sensor).alias("sensor"), *fields_fn(sensor))
                for sensor in sensors
            )
        )
    )


def unpivot_sensors(
    readings: DataFrame,
    sensors: Sequence[str],
    id_cols: Sequence[str],
    value_fn: Callable[[str], Column] = finite,
) -> DataFrame:
    """Unpivot readings to ``sensor`` and ``value``, dropping rows where ``value_fn`` gives null."""
    sensor_values = explode_sensors(
        sensors, lambda sensor: [value_fn(sensor).alias("value")]
    )
    return readings.select(*id_cols, sensor_values).filter(F.col("value").isNotNull())
