"""A day-ahead forecast of each machine's hourly throughput."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.clock import (
    DateLike,
    day_of,
    minutes_interval,
    timestamp_literal,
    period_start,
)
from orelens.functions.measures import VALID_RANGES, has_key, is_valid
from orelens.functions.numbers import clamp

HALF_LIFE_DAYS = 7
# Pseudo-count of hours that shrinks daily seasonality towards zero, so that the forecast for a
# machine with little history stays close to its mean.
_FLAT_PRIOR_HOURS = 200


def throughput_forecast(readings: DataFrame, day: DateLike) -> DataFrame:
    """Forecast the 24 hours of ``day`` for every machine that reported on the previous day.

    The model is a mean level plus one daily harmonic, fitted to the hourly means before ``day``
    with exponentially decaying weights. Actuals are included where available.
    """
    day_start = timestamp_literal(day)
    hour_ts = F.col("hour_ts")
    hourly = (
        readings.filter(has_key() & is_valid("throughput_tph"))
        .filter(F.col("reading_ts") < day_start + minutes_interval(24 * 60))
        .groupBy("equipment_id", period_start("reading_ts", 60).alias("hour_ts"))
        .agg(F.avg("throughput_tph").alias("tph"))
        .withColumn("age_days", F.date_diff(day_of(day_start), day_of(hour_ts)))
    )
    age_days, tph = F.col("age_days"), F.col("tph")
    weight = F.when(age_days > 0, F.pow(0.5, age_days / HALF_LIFE_DAYS))
    level = F.try_divide(F.sum(weight * tph), F.sum(weight))
    angle = F.hour(hour_ts) * (2 * math.pi / 24)

    def fit_amplitude(basis: Column) -> Column:
        projection = F.sum(weight * tph * basis) - level * F.sum(weight * basis)
        return 2 * projection / (F.sum(weight) + _FLAT_PRIOR_HOURS)

    hourly_actuals = F.collect_list(F.when(age_days == 0, F.struct(hour_ts, tph)))
    models = hourly.groupBy("equipment_id").agg(
        F.bool_or(age_days == 1).alias("reported_day_before"),
        level.alias("level"),
        fit_amplitude(F.sin(angle)).alias("sine"),
        fit_amplitude(F.cos(angle)).alias("cosine"),
        F.map_from_entries(hourly_actuals).alias("actual"),
    )
    forecast = (
        F.col("level") + F.col("sine") * F.sin(angle) + F.col("cosine") * F.cos(angle)
    )
    return (
        models.filter("reported_day_before")
        .withColumn(
            "hour_ts",
            F.explode(
                F.sequence(
                    day_start,
                    day_start + minutes_interval(23 * 60),
                    minutes_interval(60),
                )
            ),
        )
        .select(
            "equipment_id",
            "hour_ts",
            F.try_element_at("actual", hour_ts).alias("actual_tph"),
            clamp(forecast, *VALID_RANGES["throughput_tph"]).alias("forecast_tph"),
        )
    )
