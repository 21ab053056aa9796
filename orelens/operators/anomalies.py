"""Detect anomalous readings relative to each machine's baseline while running."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.clock import period_start
from orelens.functions.measures import (
    MACHINE_KEY,
    READING_KEY,
    SENSORS,
    has_key,
    is_running,
    is_valid,
    valid_or_null,
)
from orelens.functions.numbers import varies, round_to_tolerance
from orelens.operators.selection import explode_sensors
from orelens.operators.skew import Lookup, join_lookup, join_stored_table
from orelens.operators.sliding import split_coarse_fine, sliding_sums

Z_SCORE_THRESHOLD = 3.0
# Chi-squared critical value for four degrees of freedom at p = 0.001.
DISTANCE_SQ_LIMIT = 18.467
# Below these, a baseline has too little variance, or the sensors are too collinear, for scoring.
MIN_DEVIATION = 0.001
MIN_DETERMINANT = 1e-6


def compute_sensor_baselines(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, min_values: int = 2
) -> DataFrame:
    """Compute ``<sensor>_mean`` and ``<sensor>_std`` per machine from valid running readings.

    The standard deviation is null if the values are too few or constant, which disables scoring.
    """
    agg_exprs = []
    for sensor in sensors:
        value = valid_or_null(sensor)
        is_usable = (F.count(value) >= min_values) & varies(value)
        agg_exprs.append(F.avg(value).alias(f"{sensor}_mean"))
        agg_exprs.append(F.when(is_usable, F.stddev_samp(value)).alias(f"{sensor}_std"))
    return (
        readings.filter(has_key() & is_running()).groupBy(*MACHINE_KEY).agg(*agg_exprs)
    )


def z_score(sensor: str, value: Column) -> Column:
    """Return the z-score of ``value``. Requires the columns from ``compute_sensor_baselines``."""
    return F.try_divide(value - F.col(f"{sensor}_mean"), f"{sensor}_std")


def score_against_baselines(
    readings: DataFrame,
    baselines: DataFrame,
    sensors: Sequence[str] = SENSORS,
    z_limit: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return one row per running reading and valid sensor value with ``abs(z) > z_limit``."""
    scores = {
        f"{sensor}_z": z_score(sensor, valid_or_null(sensor)) for sensor in sensors
    }

    def build_fields(sensor: str) -> list[Column]:
        return [
            F.col(sensor).alias("sensor_value"),
            F.col(f"{sensor}_mean").alias("baseline_mean"),
            F.col(f"{sensor}_std").alias("baseline_std"),
            F.col(f"{sensor}_z").alias("z_score"),
        ]

    running = readings.filter(has_key() & is_running())
    # If the baselines are too large to broadcast, a hash join buffers only them, not the readings.
    return (
        join_stored_table(running, baselines, "equipment_id", "inner", hashed=True)
        .withColumns(scores)
        .filter(F.greatest(F.lit(0), *map(F.abs, scores)) > z_limit)
        .select("equipment_id", "reading_ts", explode_sensors(sensors, build_fields))
        .filter(F.abs("z_score") > z_limit)
    )


def detect_zscore_anomalies(
    readings: DataFrame, z_limit: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Detect sensor outliers by z-score against all of the machine's running readings."""
    return score_against_baselines(
        readings, compute_sensor_baselines(readings), z_limit=z_limit
    )


def detect_rolling_zscore_anomalies(
    readings: DataFrame,
    window_hours: float = 24,
    min_rows: int = 12,
    z_limit: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Detect temperature outliers against each machine's trailing window, ignoring slow drift."""

    def rolling_z_score(col_name: str) -> Column:
        return F.try_divide(F.col(col_name) - F.col("baseline_mean"), "baseline_std")

    valid_readings = readings.filter(
        has_key() & is_running() & is_valid("temperature_c")
    )
    valid_readings = valid_readings.select(
        "equipment_id", "reading_ts", "temperature_c"
    )
    candidates = (
        _trailing_baselines(valid_readings, timedelta(hours=window_hours))
        .filter(F.col("baseline_rows") >= min_rows)
        .filter(
            F.greatest(-rolling_z_score("coolest"), rolling_z_score("warmest"))
            > z_limit
        )
        .filter(F.col("baseline_std") > MIN_DEVIATION)
        .select(*READING_KEY, "baseline_rows", "baseline_mean", "baseline_std")
    )
    return (
        Lookup(candidates, READING_KEY)
        .join_onto_few(valid_readings)
        .withColumn("z_score", rolling_z_score("temperature_c"))
        .filter(F.abs(round_to_tolerance("z_score")) > z_limit)
    )


def detect_multivariate_anomalies(
    readings: DataFrame, min_rows: int = 50, threshold: float = DISTANCE_SQ_LIMIT
) -> DataFrame:
    """Detect multivariate outliers across the four sensors by squared Mahalanobis distance.

    Each sensor is regressed on the preceding ones (an LDL factorization of the covariance matrix).
    The residuals are uncorrelated, so the distance is a sum of squared standardized residuals.
    """
    valid_readings = readings.filter(has_key() & is_running() & is_valid(*SENSORS))
    valid_readings = valid_readings.select("equipment_id", "reading_ts", *SENSORS)
    scored = join_lookup(
        valid_readings, _factored_covariances(valid_readings, min_rows), MACHINE_KEY
    )
    for i, sensor in enumerate(SENSORS):
        regression_terms = "".join(
            f" - cov_{j}_{i} / cov_{j}_{j} * rest_{j}" for j in range(i)
        )
        scored = scored.withColumn(
            f"rest_{i}", F.expr(f"{sensor} - mean_{i}{regression_terms}")
        )
    distance_sql = " + ".join(
        f"rest_{i} * rest_{i} / cov_{i}_{i}" for i in range(len(SENSORS))
    )
    scored = scored.select(
        *valid_readings.columns, F.expr(distance_sql).alias("distance_sq")
    )
    return scored.filter(F.col("distance_sq") > threshold)


def detect_temperature_cusum_alarms(
    readings: DataFrame, slack: float = 0.5, threshold: float = 5.0, min_hours: int = 24
) -> DataFrame:
    """Detect small, sustained temperature increases per machine with a one-sided CUSUM.

    The sum resets after each alarm, which a window function cannot express, so it is folded over
    an array of hourly means. The array has at most 24 elements per day at any sampling rate.
    """
    machine_series = (
        readings.filter(has_key() & is_running() & is_valid("temperature_c"))
        .groupBy("equipment_id", period_start("reading_ts", 60).alias("hour_ts"))
        .agg(F.avg("temperature_c").alias("mean_temperature_c"))
        .groupBy("equipment_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("hour_ts", "mean_temperature_c"))
            ).alias("hours"),
            F.avg("mean_temperature_c").alias("usual"),
            F.stddev_samp("mean_temperature_c").alias("deviation"),
        )
        .filter((F.size("hours") >= min_hours) & (F.col("deviation") > MIN_DEVIATION))
    )

    def build_state(cusum: Column, alarms: Column) -> Column:
        return F.struct(cusum.alias("cusum"), alarms.alias("alarms"))

    def update_state(acc: Column, hour: Column) -> Column:
        z = (hour["mean_temperature_c"] - F.col("usual")) / F.col("deviation")
        cusum = F.greatest(F.lit(0.0), acc["cusum"] + z - slack)
        alarm = F.array(hour.withField("cusum", cusum))
        reset_state = build_state(F.lit(0.0), F.concat(acc["alarms"], alarm))
        return F.when(cusum > threshold, reset_state).otherwise(
            build_state(cusum, acc["alarms"])
        )

    alarm_type = (
        "struct<hour_ts: timestamp_ntz, mean_temperature_c: double, cusum: double>"
    )
    initial_state = build_state(F.lit(0.0), F.array().cast(f"array<{alarm_type}>"))
    return machine_series.select(
        "equipment_id",
        F.inline(F.aggregate("hours", initial_state, update_state)["alarms"]),
    )


def _trailing_baselines(readings: DataFrame, period: timedelta) -> DataFrame:
    """Compute min/max temperature per machine and timestamp, with preceding-period statistics."""
    coarse, fine = split_coarse_fine("temperature_c")
    sum_exprs = {
        "baseline_rows": F.lit(1),
        "coarse": coarse,
        "fine": fine,
        "coarse_squares": coarse * coarse,
        "fine_squares": (2 * coarse + fine) * fine,
    }
    extremes = {"coolest": F.min("temperature_c"), "warmest": F.max("temperature_c")}
    # n * sum(x^2) - sum(x)^2. The large terms cancel first, and exactly, to preserve precision.
    variance_numerator = """(baseline_rows * coarse_squares - coarse * coarse)
        + (baseline_rows * fine_squares - (2 * coarse + fine) * fine)"""
    variance_denominator = "baseline_rows * (baseline_rows - 1D)"
    return sliding_sums(
        readings, period, sum_exprs, include_now=False, own=extremes
    ).selectExpr(
        *READING_KEY,
        *extremes,
        "baseline_rows",
        "try_divide(coarse + fine, baseline_rows) AS baseline_mean",
        f"sqrt(try_divide(greatest({variance_numerator}, 0), {variance_denominator})) AS baseline_std",
    )


def _factored_covariances(readings: DataFrame, min_rows: int) -> DataFrame:
    """Compute per-machine ``mean_i`` and ``cov_i_j``, controlling for the sensors before ``i``."""
    indices = range(len(SENSORS))
    pairs = [(i, i) for i in indices] + list(combinations(indices, 2))
    machine_stats = (
        readings.groupBy(*MACHINE_KEY)
        .agg(
            F.least(F.count("*") >= min_rows, *map(varies, SENSORS)).alias("usable"),
            *(F.avg(sensor).alias(f"mean_{i}") for i, sensor in enumerate(SENSORS)),
            *(
                F.covar_samp(SENSORS[i], SENSORS[j]).alias(f"cov_{i}_{j}")
                for i, j in pairs
            ),
        )
        .withColumn("variances", F.expr(" * ".join(f"cov_{i}_{i}" for i in indices)))
    )
    for k in indices[:-1]:
        machine_stats = machine_stats.withColumns(
            {
                f"cov_{i}_{j}": F.expr(
                    f"cov_{i}_{j} - try_divide(cov_{k}_{i} * cov_{k}_{j}, cov_{k}_{k})"
                )
                for i, j in pairs
                if i > k
            }
        )
    determinant = F.try_divide(
        F.expr(" * ".join(f"cov_{i}_{i}" for i in indices)), "variances"
    )
    return machine_stats.filter(F.col("usable") & (determinant >= MIN_DETERMINANT))
