"""Estimate each machine's baseline temperature and pressure by iterative sigma clipping."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelens.functions.measures import CONDITION_SENSORS, is_running
from orelens.functions.numbers import null_to_false, varies
from orelens.operators.selection import unpivot_sensors
from orelens.operators.skew import SkewedKeyLookup, find_large_groups
from orelens.scratch import materialize, materialize_to_parquet

_GROUP_KEY = ["equipment_id", "sensor"]
_RESULT_SCHEMA = (
    "equipment_id string, sensor string, samples bigint, kept bigint, rounds int, "
    "baseline_mean double, baseline_std double"
)


def sigma_clipped_baseline(
    readings: DataFrame, sigmas: float = 3.0, max_rounds: int = 20
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per machine and sensor.

    Uses only readings taken while the machine is running, and iteratively removes values more
    than ``sigmas`` standard deviations from the mean.

    Values are first aggregated into a histogram, which is small for a sensor with limited
    precision, so a single task can run all of its iterations. Histograms too large for one task
    are clipped across the cluster, with one aggregation per iteration.
    """
    running = readings.filter(F.col("equipment_id").isNotNull() & is_running())
    values = unpivot_sensors(running, CONDITION_SENSORS, ["equipment_id"])
    counts = values.groupBy(*_GROUP_KEY, "value").agg(F.count("*").alias("copies"))
    histograms = materialize_to_parquet(counts)
    large_groups = find_large_groups(histograms, _GROUP_KEY)
    small_df, large_df = large_groups.split(histograms)
    baselines = _clip_per_group(small_df, sigmas, max_rounds)
    if large_groups:
        baselines = baselines.union(
            _clip_distributed(large_df, sigmas, max_rounds)[baselines.columns]
        )
    return baselines


def _clip_per_group(histograms: DataFrame, sigmas: float, max_rounds: int) -> DataFrame:
    def clip_histogram(histogram: pa.Table) -> pa.Table:
        values = histogram["value"].to_numpy()
        counts = histogram["copies"].to_numpy()
        num_samples = counts.sum()
        for rounds in range(max_rounds + 1):
            num_inliers = counts.sum()
            if len(values) == 1:
                mean = values[0]
                std = 0.0 if num_inliers > 1 else None
                break
            mean = np.average(values, weights=counts)
            std = np.sqrt(np.sum(counts * (values - mean) ** 2) / (num_inliers - 1))
            is_outlier = np.abs(values - mean) > sigmas * std
            if rounds == max_rounds or not is_outlier.any():
                break
            values = values[~is_outlier]
            counts = counts[~is_outlier]
        return pa.table(
            {
                "equipment_id": histogram["equipment_id"][:1],
                "sensor": histogram["sensor"][:1],
                "samples": [num_samples],
                "kept": [num_inliers],
                "rounds": pa.array([rounds], pa.int32()),
                "baseline_mean": [mean],
                "baseline_std": pa.array([std], pa.float64()),
            }
        )

    return histograms.groupBy(*_GROUP_KEY).applyInArrow(clip_histogram, _RESULT_SCHEMA)


def _clip_distributed(
    histograms: DataFrame, sigmas: float, max_rounds: int
) -> DataFrame:
    """Clip large groups by joining one state row per group onto the histograms each iteration."""
    value = F.col("value")
    mean = F.col("baseline_mean")
    weight = F.col("copies")
    threshold = sigmas * F.col("baseline_std")

    def compute_stats(inliers: DataFrame) -> DataFrame:
        # Centre on the approximate median to avoid catastrophic cancellation when variance is low.
        offset, n = value - F.col("centre"), F.sum(weight)
        shift = F.sum(weight * offset) / n
        sum_squares = F.greatest(
            F.sum(weight * offset * offset) - n * shift * shift, F.lit(0.0)
        )
        variance = F.try_divide(
            F.when(varies(value), sum_squares).otherwise(0.0), n - 1
        )
        return inliers.groupBy(*_GROUP_KEY, "samples", "centre", "rounds").agg(
            n.alias("kept"),
            (F.col("centre") + shift).alias("baseline_mean"),
            F.sqrt(variance).alias("baseline_std"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )

    initial = histograms.groupBy(*_GROUP_KEY).agg(
        F.sum(weight).alias("samples"),
        F.percentile_approx(value, 0.5, 100).alias("centre"),
        F.lit(0).alias("rounds"),
    )
    state = materialize(
        compute_stats(SkewedKeyLookup(initial, _GROUP_KEY).join_onto(histograms))
    )
    max_deviation = F.greatest(F.col("greatest") - mean, mean - F.col("least"))
    has_outliers = null_to_false(
        (F.col("least") < F.col("greatest")) & (max_deviation > threshold)
    )
    is_inlier = value.between(F.col("least"), F.col("greatest")) & (
        F.abs(value - mean) <= threshold
    )
    for _ in range(max_rounds):
        active_state = state.filter(has_outliers).withColumn(
            "rounds", F.col("rounds") + 1
        )
        unconverged = SkewedKeyLookup(active_state, _GROUP_KEY)
        if not unconverged.count:
            break
        clipped_stats = compute_stats(
            unconverged.join_onto(histograms).filter(is_inlier)
        )
        state = materialize(state.filter(~has_outliers).unionByName(clipped_stats))
    return state
