"""Approximate statistics from bounded-size sketches that can be merged across tasks and days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.clock import day_of
from orelens.functions.measures import (
    CONDITION_SENSORS,
    MACHINE_KEY,
    READING_KEY,
    SENSORS,
    has_key,
    is_running,
)
from orelens.functions.numbers import finite
from orelens.operators.selection import explode_sensors
from orelens.operators.skew import Lookup

ENVELOPE = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
QUARTILES = {"q1": 0.25, "q3": 0.75}

# Accuracy for percentile_approx: the relative rank error is about 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# 2^14 registers: 8 kB per sketch and a standard error below 1%.
SKETCH_LOG_SIZE = 14


def approx_sensor_quantiles(
    readings: DataFrame, quantiles: Mapping[str, float] = ENVELOPE
) -> DataFrame:
    """Estimate sensor quantiles per machine while running. Each estimate is an observed value."""
    machine_quantiles = _quantiles_per_machine(
        _filter_running(readings), SENSORS, quantiles
    )
    unpivoted = machine_quantiles.select(
        "equipment_id", explode_sensors(SENSORS, lambda s: [f"{s}_quantiles.*"])
    )
    return unpivoted.filter(F.col("samples") > 0)


def approx_outlier_fences(
    readings: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Compute Tukey fences ``iqr_multiplier`` IQRs beyond the quartiles and count the outliers."""

    def compute_fences(sensor: str) -> tuple[Column, Column]:
        q1 = F.col(f"{sensor}_quantiles.q1")
        q3 = F.col(f"{sensor}_quantiles.q3")
        margin = iqr_multiplier * (q3 - q1)
        return (q1 - margin).alias("low_limit"), (q3 + margin).alias("high_limit")

    def count_outliers(sensor: str) -> Column:
        return F.count_if(~finite(sensor).between(*compute_fences(sensor))).alias(
            f"{sensor}_outliers"
        )

    def build_output_fields(sensor: str) -> list[Column | str]:
        outlier_count = F.col(f"{sensor}_outliers").alias("outliers")
        return [f"{sensor}_quantiles.*", *compute_fences(sensor), outlier_count]

    running_readings = _filter_running(readings)
    # Estimates depend on merge order, so compute them once for both the counts and the output.
    quartile_lookup = Lookup(
        _quantiles_per_machine(running_readings, CONDITION_SENSORS, QUARTILES),
        MACHINE_KEY,
    )
    return (
        quartile_lookup.join_onto(running_readings)
        .groupBy("equipment_id")
        .agg(*map(count_outliers, CONDITION_SENSORS))
        .join(quartile_lookup.entries, "equipment_id")
        .select("equipment_id", explode_sensors(CONDITION_SENSORS, build_output_fields))
        .filter(F.col("samples") > 0)
    )


def arrival_sketches(readings: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of reading keys and machines per load day."""
    return (
        readings.filter(has_key())
        .groupBy(day_of("load_ts").alias("load_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*READING_KEY), SKETCH_LOG_SIZE).alias(
                "readings"
            ),
            # Hash first because HLL sketches ignore the empty string, which is a valid ID here.
            F.hll_sketch_agg(F.xxhash64("equipment_id"), SKETCH_LOG_SIZE).alias(
                "machines"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from sketches, per load day and overall (null ``load_day``)."""
    return (
        sketches.rollup("load_day")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("readings")).alias(
                "distinct_readings"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("machines")).alias(
                "distinct_machines"
            ),
        )
        .filter(F.col("row_count") > 0)
    )


def _filter_running(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("equipment_id").isNotNull() & is_running())


def _quantiles_per_machine(
    readings: DataFrame, sensors: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    def summarize_sensor(sensor: str) -> Column:
        value = finite(sensor)
        estimates = F.percentile_approx(value, list(quantiles.values()), RANK_ACCURACY)
        quantile_cols = (
            estimates[index].alias(name) for index, name in enumerate(quantiles)
        )
        return F.struct(F.count(value).alias("samples"), *quantile_cols).alias(
            f"{sensor}_quantiles"
        )

    return readings.groupBy(*MACHINE_KEY).agg(*map(summarize_sensor, sensors))
