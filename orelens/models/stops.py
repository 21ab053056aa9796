"""Classifiers that predict the risk of an upcoming stop and the likely reason for a stop.

Both use sensor deviations from each machine's own baseline as features, so one model covers the
whole fleet, including new machines.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orelens.functions.clock import (
    TimestampLike,
    minutes_interval,
    minutes_between,
    timestamp_literal,
    period_start,
)
from orelens.functions.measures import SENSORS, has_key, is_running, valid_or_null
from orelens.functions.numbers import finite
from orelens.functions.text import normalize_reason
from orelens.models.classify import feature_array, fit_classifier, expand_score_features
from orelens.scratch import materialize_to_parquet

# Readings at the end of an hour are the most predictive of the next hour.
_CLOSING_FROM_MINUTE = 40
# A stop's sensor features come from the time slots preceding the slot in which it started.
_SLOT_MINUTES = 10
_LOOKBACK_SLOTS = 3


def stop_risk(
    readings: DataFrame, events: DataFrame, cutoff: TimestampLike
) -> DataFrame:
    """Predict next-hour stop probability for each machine's running hours from ``cutoff`` on.

    The model is trained on data before ``cutoff``, and features use no future data. The actual
    outcome is returned alongside the prediction.
    """
    examples = materialize_to_parquet(_build_hourly_examples(readings, events))
    outcome_known = F.col("hour_ts") + minutes_interval(120) <= timestamp_literal(
        cutoff
    )
    training = examples.filter(outcome_known).withColumn(
        "label", F.col("stops_next_hour").cast("int")
    )
    predict = fit_classifier(training, classes=2)
    return predict(
        examples.filter(F.col("hour_ts") >= timestamp_literal(cutoff))
    ).select(
        "equipment_id", "hour_ts", "stops_next_hour", F.col("chances")[1].alias("risk")
    )


def suggest_reasons(
    events: DataFrame, readings: DataFrame, cutoff: TimestampLike, num_classes: int = 8
) -> DataFrame:
    """Classify each stop from ``cutoff`` on as one of the most frequent reasons logged before it.

    The features are the stop's duration and the readings immediately preceding it.
    """
    stops = materialize_to_parquet(_build_stop_examples(events, readings))
    history = stops.filter(F.col("start_ts") < timestamp_literal(cutoff)).dropna(
        subset="logged_reason"
    )
    reason_counts = (
        history.groupBy("logged_reason")
        .count()
        .orderBy(F.desc("count"), "logged_reason")
    )
    class_names = [row.logged_reason for row in reason_counts.take(num_classes)]
    reasons = F.lit(class_names).cast("array<string>")
    training = history.withColumn(
        "label", F.array_position(reasons, F.col("logged_reason")) - 1
    )
    predict = fit_classifier(training.filter(F.col("label") >= 0), len(class_names))
    predicted_position = F.array_position("chances", F.array_max("chances")).cast("int")
    return predict(stops.filter(F.col("start_ts") >= timestamp_literal(cutoff))).select(
        "equipment_id",
        "start_ts",
        "logged_reason",
        F.try_element_at(reasons, predicted_position).alias("suggested_reason"),
    )


def _deviation_scores(prefix: str, window: WindowSpec) -> dict[str, Column]:
    """Return z-scores of the ``<prefix><sensor>`` columns against ``<sensor>`` over ``window``.

    Power is scored on its residual after regressing on throughput.
    """
    deviations = {s: F.col(f"{prefix}{s}") - F.avg(s).over(window) for s in SENSORS}
    variances = {s: F.var_pop(s).over(window) for s in SENSORS}
    covariance = F.covar_pop("power_kw", "throughput_tph").over(window)
    slope = F.try_divide(covariance, variances["throughput_tph"])
    deviations["power_kw"] -= slope * deviations["throughput_tph"]
    variances["power_kw"] -= slope * covariance
    return {
        f"{s}_score": finite(F.try_divide(deviations[s], F.sqrt(variances[s])))
        for s in SENSORS
    }


def _build_hourly_examples(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Build one example per machine and running hour, capping window partitions at 24 rows/day."""
    is_end_of_hour = F.minute("reading_ts") >= _CLOSING_FROM_MINUTE
    hourly = (
        readings.filter(has_key() & is_running())
        .groupBy("equipment_id", period_start("reading_ts", 60).alias("hour_ts"))
        .agg(
            F.max(F.minute("reading_ts")).alias("last_minute"),
            *(F.avg(valid_or_null(s)).alias(s) for s in SENSORS),
            *(
                F.avg(F.when(is_end_of_hour, valid_or_null(s))).alias(f"closing_{s}")
                for s in SENSORS
            ),
        )
    )
    hours_before_stops = events.select(
        "equipment_id",
        (period_start("start_ts", 60) - minutes_interval(60)).alias("hour_ts"),
        F.lit(True).alias("stops_next_hour"),
    ).distinct()
    history_window = (
        Window.partitionBy("equipment_id")
        .orderBy("hour_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Smooth with a prior of one stop per day, so a machine with no history gets a plausible rate.
    stop_rate = (F.count_if("stops_next_hour").over(history_window) + 1) / (
        F.count("*").over(history_window) + 24
    )
    scores = _deviation_scores("closing_", history_window)
    features = [feature for score in scores for feature in expand_score_features(score)]
    return (
        hourly.join(hours_before_stops, ["equipment_id", "hour_ts"], "left")
        .fillna({"stops_next_hour": False})
        .withColumns({**scores, "stop_rate": stop_rate})
        .select(
            "equipment_id",
            "hour_ts",
            "stops_next_hour",
            feature_array([*features, F.log("stop_rate"), F.col("last_minute")]),
        )
    )


def _build_stop_examples(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Build one example per stop. Readings are pre-aggregated into slots to limit join fan-out."""
    stop_cols = ["equipment_id", "start_ts", "logged_reason", "length_min"]
    elapsed_min = F.when(
        F.col("end_ts") > F.col("start_ts"), minutes_between("start_ts", "end_ts")
    )
    stops = (
        events.dropna(subset=["equipment_id", "start_ts"])
        .groupBy("equipment_id", "start_ts")
        .agg(
            F.min(normalize_reason("reason")).alias("logged_reason"),
            F.coalesce(F.max(elapsed_min), F.max(F.abs(finite("duration_min")))).alias(
                "length_min"
            ),
        )
    )
    scores = _deviation_scores("", Window.partitionBy("equipment_id"))
    slots = (
        readings.filter(has_key() & is_running())
        .groupBy(
            "equipment_id", period_start("reading_ts", _SLOT_MINUTES).alias("slot_ts")
        )
        .agg(*(F.avg(valid_or_null(sensor)).alias(sensor) for sensor in SENSORS))
        .withColumns(scores)
    )
    stop_slot = F.col("own_slot")
    step = minutes_interval(_SLOT_MINUTES)
    lookback_slots = F.sequence(
        stop_slot - step * _LOOKBACK_SLOTS, stop_slot - step, step
    )
    log_duration = F.log1p("length_min")
    features = [feature for score in scores for feature in expand_score_features(score)]
    return (
        stops.withColumn("own_slot", period_start("start_ts", _SLOT_MINUTES))
        .withColumn("slot_ts", F.explode(lookback_slots))
        .join(slots, ["equipment_id", "slot_ts"], "left")
        .groupBy(*stop_cols)
        .agg(*(F.avg(score).alias(score) for score in scores))
        .select(
            *stop_cols,
            feature_array(
                [
                    *features,
                    log_duration,
                    log_duration**2,
                    log_duration.isNull().cast("int"),
                ]
            ),
        )
    )
