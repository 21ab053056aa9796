"""Backtest z-score alarms against the downtime log to choose a threshold for each sensor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelens.functions.clock import (
    TimestampLike,
    minutes_interval,
    minutes_between,
    timestamp_literal,
)
from orelens.functions.measures import SENSORS
from orelens.operators.anomalies import (
    score_against_baselines,
    compute_sensor_baselines,
)
from orelens.operators.ordered import Scan, apply_per_group, running_min
from orelens.operators.selection import explode_sensors
from orelens.operators.skew import join_lookup
from orelens.scratch import materialize

_BACKTEST_KEYS = ("equipment_id", "sensor", "threshold")


def zscore_backtest(
    readings: DataFrame,
    events: DataFrame,
    cutoff: TimestampLike,
    thresholds: Sequence[int] = (2, 3, 4, 5),
    horizon_min: float = 120,
    min_values: int = 30,
) -> DataFrame:
    """Report alarms, true alarms, stops, warned stops and mean lead time per sensor and threshold.

    Baselines are fitted on readings before ``cutoff``; alarms and stops are evaluated from
    ``cutoff`` onward. An alarm warns of any stop on the same machine that starts after it and
    within ``horizon_min``. Lead time is measured from a stop's earliest warning. Machines without
    a baseline for a sensor are excluded from that sensor's results.

    To avoid joining alarms to stops, a single reverse-chronological scan finds the next stop for
    each alarm and the first alarm from the start of each stop's warning horizon.
    """
    cutoff_ts = timestamp_literal(cutoff)
    horizon = minutes_interval(horizon_min)
    exploded_thresholds = F.explode(F.lit(list(thresholds)))
    train_df = readings.filter(F.col("reading_ts") < cutoff_ts)
    baselines = materialize(compute_sensor_baselines(train_df, SENSORS, min_values))

    test_df = readings.filter(F.col("reading_ts") >= cutoff_ts)
    alarms = (
        score_against_baselines(test_df, baselines, SENSORS, min(thresholds))
        .groupBy("equipment_id", "sensor", "reading_ts")
        .agg(F.max(F.abs("z_score")).alias("worst"))
        .withColumn("threshold", exploded_thresholds)
        .filter("worst > threshold")
        .selectExpr(*_BACKTEST_KEYS, "reading_ts AS at", "'alarm' AS kind")
    )
    stops = (
        events.filter(F.col("start_ts") >= cutoff_ts)
        .select("equipment_id", "start_ts")
        .distinct()
    )
    sensor_stddevs = explode_sensors(
        SENSORS, lambda sensor: [F.col(f"{sensor}_std").alias("deviation")]
    )
    horizon_start = F.col("start_ts") - horizon
    horizon_bounds = F.stack(
        F.lit(2), "start_ts", F.lit("stop"), horizon_start, F.lit("opening")
    )
    horizons = (
        join_lookup(stops, baselines, ["equipment_id"])
        .select("equipment_id", "start_ts", sensor_stddevs)
        .filter("deviation IS NOT NULL")
        .withColumn("threshold", exploded_thresholds)
        .select(*_BACKTEST_KEYS, horizon_bounds.alias("at", "kind"))
    )
    timeline = apply_per_group(
        materialize(alarms.union(horizons)), _BACKTEST_KEYS, _add_lookahead_columns
    )

    sensor_threshold_grid = readings.sparkSession.range(1).select(
        F.explode(F.lit(list(SENSORS))).alias("sensor"),
        exploded_thresholds.alias("threshold"),
    )
    kind = F.col("kind")
    horizon_end = F.col("at") + horizon
    is_warned = (kind == "opening") & (F.col("next_alarm") < horizon_end)
    return (
        timeline.unionByName(sensor_threshold_grid, allowMissingColumns=True)
        .groupBy("sensor", "threshold")
        .agg(
            F.count_if(kind == "alarm").alias("alarms"),
            F.count_if((kind == "alarm") & (F.col("next_stop") <= horizon_end)).alias(
                "true_alarms"
            ),
            F.count_if(kind == "stop").alias("stops"),
            F.count_if(is_warned).alias("warned_stops"),
            F.avg(F.when(is_warned, minutes_between("next_alarm", horizon_end))).alias(
                "mean_lead_min"
            ),
        )
    )


def _add_lookahead_columns(timeline: DataFrame, scan: Scan) -> DataFrame:
    """Add the ``next_alarm`` and ``next_stop`` timestamps.

    Alarms sort first on timestamp ties: an alarm must not match a simultaneous stop, but a horizon
    start must match a simultaneous alarm.
    """
    lookahead_cols = {
        f"next_{kind}": running_min(F.when(F.col("kind") == kind, F.col("at")))
        for kind in ("alarm", "stop")
    }
    return scan(timeline, _BACKTEST_KEYS, [F.desc("at"), "kind"], **lookahead_cols)
