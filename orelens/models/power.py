"""Per-machine linear regression of power on throughput, and imputation of missing power."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.clock import day_of
from orelens.functions.measures import (
    MACHINE_KEY,
    VALID_RANGES,
    has_key,
    is_running,
    is_valid,
    valid_or_null,
)
from orelens.functions.numbers import clamp, varies
from orelens.operators.skew import SkewedKeyLookup, find_large_groups, join_lookup
from orelens.scratch import materialize, materialize_to_parquet

HUBER_KW = 20.0
# IRLS stops once an iteration reduces the loss by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-8
_ROBUST_RESULT_SCHEMA = "equipment_id string, samples bigint, idle_kw double, kw_per_tph double, mean_loss double"

# Relative residuals are clipped to this limit so that outliers cannot dominate the daily excess.
_DAY_EXCESS_LIMIT = 0.15
# Pseudo-count of zero-residual readings, which regularizes days with few readings.
_DAY_PRIOR_ROWS = 5


def select_load_points(readings: DataFrame) -> DataFrame:
    """Select running readings with a non-null equipment ID and valid throughput and power."""
    is_usable = F.col("equipment_id").isNotNull() & is_running()
    return readings.filter(is_usable & is_valid("throughput_tph", "power_kw"))


def predicted_power_kw() -> Column:
    """Return the power that the fitted model predicts at the row's throughput."""
    return F.col("idle_kw") + F.col("kw_per_tph") * F.col("throughput_tph")


def power_curve(readings: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit each machine's idle power (intercept) and kW per tph (slope) by least squares."""
    models = _fit_least_squares(select_load_points(readings), min_rows).filter(
        "has_slope"
    )
    residual_variance = F.greatest(
        F.col("power_variance") - F.col("explained"), F.lit(0.0)
    )
    return models.select(
        "equipment_id",
        "samples",
        "idle_kw",
        "kw_per_tph",
        F.sqrt(residual_variance).alias("rmse_kw"),
        (1 - F.try_divide(residual_variance, "power_variance")).alias("r_squared"),
    )


def robust_power_curve(
    readings: DataFrame, min_rows: int = 30, huber_kw: float = HUBER_KW
) -> DataFrame:
    """Fit each machine's power curve with Huber loss, which is robust to overloads and glitches."""
    return fit_huber_regression(select_load_points(readings), min_rows, huber_kw)


def fit_huber_regression(
    points: DataFrame, min_rows: int, huber_kw: float = HUBER_KW
) -> DataFrame:
    """Fit ``power_kw`` on ``throughput_tph`` per machine by iteratively reweighted least squares.

    A typical machine is fitted in one task after a single shuffle. Machines with too many rows
    for one task use a distributed fit, with one aggregation per iteration.
    """
    points = points.select("equipment_id", "throughput_tph", "power_kw")
    large_groups = find_large_groups(points, MACHINE_KEY)
    regular_points, skewed_points = large_groups.split(points)
    models = _fit_irls_per_group(regular_points, min_rows, huber_kw)
    if large_groups:
        models = models.union(
            _fit_irls_distributed(skewed_points, min_rows, huber_kw)[models.columns]
        )
    return models


def power_imputation(
    readings: DataFrame, min_rows: int = 50, held_out_minutes: int = 5
) -> DataFrame:
    """Estimate power for running readings without a valid value, and for a holdout set.

    The estimate is the regression prediction scaled by the machine's excess power on that day,
    which accounts for ore hardness and wear. The first ``held_out_minutes`` of every hour are
    excluded from training and also returned, so that the error can be measured.
    """
    running = readings.filter(
        has_key() & is_running() & is_valid("throughput_tph")
    ).select(
        "equipment_id",
        "reading_ts",
        "throughput_tph",
        valid_or_null("power_kw").alias("power_kw"),
    )
    is_training = F.col("power_kw").isNotNull() & (
        F.minute("reading_ts") >= held_out_minutes
    )
    models = _fit_least_squares(running.filter(is_training), min_rows).select(
        *MACHINE_KEY, "idle_kw", "kw_per_tph"
    )
    predictions = join_lookup(running, models, MACHINE_KEY).withColumns(
        {"day": day_of("reading_ts"), "line_kw": predicted_power_kw()}
    )
    excess = clamp(
        F.try_divide("power_kw", "line_kw") - 1, -_DAY_EXCESS_LIMIT, _DAY_EXCESS_LIMIT
    )
    daily_excess = (
        predictions.filter(is_training)
        .groupBy("equipment_id", "day")
        .agg((F.sum(excess) / (F.count(excess) + _DAY_PRIOR_ROWS)).alias("day_excess"))
    )
    estimate = F.col("line_kw") * (1 + F.coalesce("day_excess", F.lit(0.0)))
    return join_lookup(
        predictions.filter(~is_training), daily_excess, ["equipment_id", "day"], "left"
    ).select(
        *running.columns,
        clamp(estimate, *VALID_RANGES["power_kw"]).alias("estimated_kw")
    )


def _fit_least_squares(points: DataFrame, min_rows: int) -> DataFrame:
    """Fit OLS per machine in a single aggregation. The slope is zero if throughput is constant."""
    covariance = F.covar_pop("power_kw", "throughput_tph")
    slope = F.when(
        varies("throughput_tph"), F.try_divide(covariance, F.var_pop("throughput_tph"))
    )
    slope = F.coalesce(slope, F.lit(0.0))
    return (
        points.groupBy(*MACHINE_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.avg("throughput_tph").alias("mean_tph"),
            varies("throughput_tph").alias("has_slope"),
            (F.avg("power_kw") - slope * F.avg("throughput_tph")).alias("idle_kw"),
            slope.alias("kw_per_tph"),
            F.when(varies("power_kw"), F.var_pop("power_kw"))
            .otherwise(0)
            .alias("power_variance"),
            (slope * covariance).alias("explained"),
        )
        .filter(F.col("samples") >= min_rows)
    )


def _fit_irls_per_group(points: DataFrame, min_rows: int, huber_kw: float) -> DataFrame:
    def fit(group: pa.Table) -> pa.Table:
        tph = group["throughput_tph"].to_numpy()
        kw = group["power_kw"].to_numpy()
        can_fit = len(tph) >= min_rows and tph.min() < tph.max()
        weights = np.ones_like(tph)
        intercept = 0.0
        slope = 0.0
        loss = np.inf
        is_improving = can_fit
        while is_improving:
            mean_tph = np.average(tph, weights=weights)
            mean_kw = np.average(kw, weights=weights)
            weighted_dev = weights * (tph - mean_tph)
            slope = np.sum(weighted_dev * (kw - mean_kw)) / np.sum(
                weighted_dev * (tph - mean_tph)
            )
            intercept = mean_kw - slope * mean_tph
            abs_residual = np.abs(kw - intercept - slope * tph)
            clipped = np.minimum(abs_residual, huber_kw)
            previous_loss = loss
            loss = np.mean(clipped * (abs_residual - clipped / 2))
            is_improving = previous_loss - loss > _CONVERGENCE_TOLERANCE * loss
            weights = huber_kw / np.maximum(abs_residual, huber_kw)
        model = {
            "equipment_id": group["equipment_id"][:1],
            "samples": [len(tph)],
            "idle_kw": [intercept],
            "kw_per_tph": [slope],
            "mean_loss": [loss],
        }
        return pa.table(model).slice(0, int(can_fit))

    return points.groupBy(*MACHINE_KEY).applyInArrow(fit, _ROBUST_RESULT_SCHEMA)


def _fit_irls_distributed(
    points: DataFrame, min_rows: int, huber_kw: float
) -> DataFrame:
    """Fit each machine by taking the better of an IRLS step and a Newton step per iteration.

    IRLS always reduces the loss but converges slowly. Newton's method may overshoot at first, but
    reaches the optimum once the set of points within the Huber threshold stops changing.
    """
    point_counts = materialize_to_parquet(
        points.groupBy(*points.columns).agg(F.count("*").alias("copies"))
    )
    centred_tph = F.col("throughput_tph") - F.col("mean_tph")
    residual = F.col("power_kw") - predicted_power_kw()
    clipped = clamp(residual, -huber_kw, huber_kw)

    def weighted_sum(value: Column) -> Column:
        return F.sum(F.col("copies") * value)

    def update_coefficients(weight: Column) -> Column:
        weighted_mean = F.try_divide(
            weighted_sum(weight * centred_tph), weighted_sum(weight)
        )
        sum_squares = weighted_sum(
            weight * centred_tph * centred_tph
        ) - weighted_mean * weighted_sum(weight * centred_tph)
        slope_delta = F.try_divide(
            weighted_sum(clipped * centred_tph) - weighted_mean * weighted_sum(clipped),
            sum_squares,
        )
        intercept_delta = F.try_divide(
            weighted_sum(clipped), weighted_sum(weight)
        ) - slope_delta * (weighted_mean + F.col("mean_tph"))
        intercept = F.col("idle_kw") + intercept_delta
        slope = F.col("kw_per_tph") + slope_delta
        return F.struct(intercept.alias("idle_kw"), slope.alias("kw_per_tph"))

    irls_update = update_coefficients(
        huber_kw / F.greatest(F.abs(residual), F.lit(huber_kw))
    )
    newton_update = update_coefficients((F.abs(residual) <= huber_kw).cast("double"))
    state_cols = [*MACHINE_KEY, "samples", "mean_tph", "previous_loss"]

    def select_best(candidates: SkewedKeyLookup) -> DataFrame:
        loss = (
            weighted_sum(clipped * (residual - clipped / 2)) / F.sum("copies")
        ).alias("mean_loss")
        model = F.struct(
            loss,
            "idle_kw",
            "kw_per_tph",
            F.array(irls_update, newton_update).alias("next"),
        )
        by_candidate = candidates.join_onto(point_counts).groupBy(
            *state_cols, "idle_kw", "kw_per_tph"
        )
        best = (
            by_candidate.agg(model.alias("line"))
            .groupBy(*state_cols)
            .agg(F.min("line").alias("line"))
        )
        return best.select(*state_cols, "line.*")

    initial_models = _fit_least_squares(points, min_rows).filter("has_slope")
    candidates = SkewedKeyLookup(
        initial_models.withColumn("previous_loss", F.lit(np.inf)), MACHINE_KEY
    )
    state = materialize(select_best(candidates))
    is_improving = F.col("previous_loss") - F.col(
        "mean_loss"
    ) > _CONVERGENCE_TOLERANCE * F.col("mean_loss")
    is_improving = is_improving & F.col("next")[0]["kw_per_tph"].isNotNull()
    while True:
        unconverged = state.filter(is_improving).withColumn(
            "previous_loss", F.col("mean_loss")
        )
        candidates = SkewedKeyLookup(
            unconverged.select(*state_cols, F.inline("next")).dropna(), MACHINE_KEY
        )
        if not candidates.count:
            return state
        state = materialize(
            state.filter(~is_improving).unionByName(select_best(candidates))
        )
