"""Tests for predictive models: holdout accuracy and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orelens.functions.clock import timestamp_literal
from orelens.models import efficiency, forecast, power, stops
from orelens.queries import condition
from orelens.sources.schemas import ASSAYS, DOWNTIME, TELEMETRY
from orelens.sources.store import Store
from tests.compare import assert_same_rows
from tests.plant import (
    timestamp_at,
    make_downtime_event,
    create_df,
    read_export,
    reading,
    read_running_telemetry,
)

CUTOFF = pd.Timestamp(condition.BACKTEST_WEEK_START)
FORECAST_DAY = pd.Timestamp(condition.BACKTEST_DAY)
HOUR = pd.Timedelta(hours=1)
ONE_DAY = pd.Timedelta(days=1)


@pytest.fixture
def awkward(spark, awkward_plant):
    store = Store(spark, awkward_plant)
    return store.read(TELEMETRY), store.read(DOWNTIME)


def test_stop_risk_ranks_pre_stop_hours_higher(spark, medium_plant):
    scored = condition.stop_risk_model(spark, medium_plant).toPandas()
    running = read_running_telemetry(medium_plant).query("reading_ts >= @CUTOFF")
    example_keys = set(
        zip(running.equipment_id, running.reading_ts.dt.floor("h"), strict=True)
    )
    events = read_export(medium_plant, DOWNTIME)
    positive_keys = set(
        zip(events.equipment_id, events.start_ts.dt.floor("h") - HOUR, strict=True)
    )
    labelled = scored[["equipment_id", "hour_ts", "stops_next_hour"]].itertuples(
        index=False
    )
    assert sorted(labelled) == sorted(
        (*key, key in positive_keys) for key in example_keys
    )

    assert scored.risk.between(0, 1).all()
    n_positive = scored.stops_next_hour.sum()
    n_negative = (~scored.stops_next_hour).sum()
    mean_rank = scored.risk.rank()[scored.stops_next_hour].mean()
    assert (mean_rank - (n_positive + 1) / 2) / n_negative >= 0.65


def test_stop_risk_does_not_leak_future_data(awkward):
    readings, events = awkward
    cutoff = timestamp_at(1560)
    horizon = timestamp_literal(timestamp_at(2880))
    expected = stops.stop_risk(readings, events, cutoff).where(
        F.col("hour_ts") < horizon
    )
    actual = stops.stop_risk(
        readings.where(F.col("reading_ts") < horizon),
        events.where(F.col("start_ts") < horizon),
        cutoff,
    )
    assert expected.select("risk").distinct().count() > 10
    assert_same_rows(actual.drop("stops_next_hour"), expected.drop("stops_next_hour"))


def test_suggested_reasons_beat_majority_class_baseline(spark, medium_plant):
    events = read_export(medium_plant, DOWNTIME)
    normalized = (
        events.reason.str.replace(r"[ \t\r\n]+", " ", regex=True)
        .str.strip(" ")
        .str.lower()
    )
    events = events.assign(tidy=normalized.where(normalized != "")).sort_values("tidy")
    logged_stops = events.groupby(
        ["equipment_id", "start_ts"], as_index=False
    ).tidy.first()
    counts = logged_stops.query("start_ts < @CUTOFF").tidy.value_counts()
    classes = sorted(counts.index, key=lambda reason: (-counts[reason], reason))[:8]

    result = condition.downtime_reason_model(spark, medium_plant)
    holdout_stops = logged_stops.query("start_ts >= @CUTOFF").itertuples(index=False)
    assert_same_rows(result.drop("suggested_reason"), list(holdout_stops))
    predictions = result.toPandas()
    assert predictions.suggested_reason.isin(classes).all()
    eval_rows = predictions[predictions.logged_reason.isin(classes)]
    accuracy = (eval_rows.suggested_reason == eval_rows.logged_reason).mean()
    assert accuracy >= eval_rows.logged_reason.value_counts(normalize=True).max() + 0.2


def test_suggested_reasons_do_not_leak_holdout_labels(awkward):
    readings, events = awkward
    cutoff = timestamp_at(2000)
    masked_df = events.withColumn(
        "reason", F.when(events.start_ts < timestamp_literal(cutoff), events.reason)
    )
    expected, actual = (
        stops.suggest_reasons(df, readings, cutoff) for df in (events, masked_df)
    )
    assert_same_rows(actual.drop("logged_reason"), expected.drop("logged_reason"))


@pytest.mark.parametrize("earlier_reason", [None, "belt"])
def test_stop_models_handle_insufficient_training_data(spark, earlier_reason):
    events = create_df(
        spark,
        [
            make_downtime_event(0, 5, reason=earlier_reason),
            make_downtime_event(600, 605, "B"),
        ],
        DOWNTIME,
    )
    readings = create_df(spark, [reading(590, "B", tph=None)])
    (stop,) = stops.suggest_reasons(events, readings, timestamp_at(300)).collect()
    assert stop.suggested_reason == earlier_reason
    assert_same_rows(
        stops.stop_risk(readings, events, timestamp_at(300)),
        [("B", timestamp_at(540), True, 0.5)],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_plant):
    readings = read_export(medium_plant).query("0 <= throughput_tph <= 1000")
    hourly = readings.groupby(
        ["equipment_id", readings.reading_ts.dt.floor("h")]
    ).throughput_tph.mean()
    machines = {
        m for m, hour in hourly.index if hour.floor("D") == FORECAST_DAY - ONE_DAY
    }
    keys = [
        (machine, FORECAST_DAY + n * HOUR)
        for machine in sorted(machines)
        for n in range(24)
    ]

    result = condition.throughput_forecast(spark, medium_plant).orderBy(
        "equipment_id", "hour_ts"
    )
    assert_same_rows(
        result.drop("forecast_tph"), [(*key, hourly.get(key)) for key in keys]
    )
    forecasts = result.toPandas()
    assert forecasts.forecast_tph.between(0, 1000).all()
    forecasts = forecasts.assign(
        repeated=[hourly.get((m, hour - ONE_DAY)) for m, hour in keys]
    ).dropna()
    rmse = (
        forecasts[["forecast_tph", "repeated"]]
        .sub(forecasts.actual_tph, axis=0)
        .pow(2)
        .mean()
        ** 0.5
    )
    assert rmse.forecast_tph <= 0.85 * rmse.repeated


def test_forecast_does_not_leak_target_day_data(awkward):
    readings = awkward[0]
    day = timestamp_at(2880).date()
    history_df = readings.where(F.col("reading_ts") < timestamp_literal(day))
    expected, actual = (
        forecast.throughput_forecast(df, day) for df in (readings, history_df)
    )
    prior_day_ids = history_df.where(
        F.col("reading_ts") >= timestamp_literal(timestamp_at(1440))
    ).select("equipment_id")
    assert expected.count() == 24 * prior_day_ids.dropna().distinct().count() > 0
    assert_same_rows(actual.drop("actual_tph"), expected.drop("actual_tph"))


def test_power_imputation_beats_machine_mean_baseline(spark, medium_plant):
    readings = read_running_telemetry(medium_plant, "throughput_tph").dropna(
        subset="reading_ts"
    )
    train_mask = readings.power_kw.between(0, 5000) & (
        readings.reading_ts.dt.minute >= 5
    )
    train_power = readings[train_mask].groupby("equipment_id").power_kw
    means = train_power.mean()[train_power.size() >= 50]

    imputed = condition.power_imputation(spark, medium_plant).toPandas()
    assert len(imputed) == (~train_mask & readings.equipment_id.isin(means.index)).sum()
    assert imputed.estimated_kw.between(0, 5000).all()
    mae = (imputed.estimated_kw - imputed.power_kw).abs().mean()
    assert (
        mae <= 0.3 * (imputed.equipment_id.map(means) - imputed.power_kw).abs().mean()
    )


def test_imputation_does_not_leak_holdout_power(awkward):
    readings = awkward[0]
    masked_df = readings.withColumn(
        "power_kw", F.when(F.minute("reading_ts") >= 5, readings.power_kw)
    )
    expected, actual = (power.power_imputation(df) for df in (readings, masked_df))
    assert not expected.isEmpty()
    assert_same_rows(actual.drop("power_kw"), expected.drop("power_kw"))


def test_only_sustained_power_shifts_are_change_points(spark):
    rng = np.random.default_rng(5)
    minute = np.arange(0, 28 * 1440, 20)
    day = minute // 1440
    damage_minute = 8 * 1440 + 600
    repair_minute = 19 * 1440 + 120
    hardness = rng.normal(15, 0.8, 28) + 3 * (np.arange(28) >= 14)
    factors = {
        "damaged and repaired": 1
        + 0.1 * ((minute >= damage_minute) & (minute < repair_minute)),
        "steady": 1,
        "wearing": 1 + 0.0025 * day,
        "one bad day": 1 + 0.5 * (day == 12),
    }
    readings = []
    for machine, factor in factors.items():
        tph = rng.uniform(100, 300, len(minute)) + 150 * (day >= 5)
        kw = (
            (400 + 3 * tph * hardness[day] / 15)
            * factor
            * rng.normal(1, 0.02, len(minute))
        )
        readings += [
            reading(float(m), machine, tph[n], kw[n]) for n, m in enumerate(minute)
        ]
    assays = [
        {"assay_date": timestamp_at(1440 * n).date(), "bond_work_index_kwhpt": value}
        for n, value in enumerate(hardness)
        if n != 22
    ]
    events = [
        make_downtime_event(
            repair_minute - 90,
            repair_minute,
            "damaged and repaired",
            reason="New  Liners",
        )
    ]

    change_points = efficiency.efficiency_change_points(
        create_df(spark, readings),
        create_df(spark, assays, ASSAYS),
        create_df(spark, events, DOWNTIME),
    )
    degradation, recovery = change_points.orderBy("change_ts").collect()
    assert {degradation.equipment_id, recovery.equipment_id} == {"damaged and repaired"}
    assert (degradation.direction, degradation.stop_reason) == ("worse", None)
    assert (recovery.direction, recovery.stop_reason) == ("better", "new liners")
    assert (
        abs(degradation.change_ts - timestamp_at(damage_minute)) <= HOUR
        and abs(recovery.change_ts - timestamp_at(repair_minute)) <= HOUR
    )
    assert (degradation.shift_pct, recovery.shift_pct) == pytest.approx(
        (10, -10), abs=2
    )


@pytest.mark.parametrize(
    "model",
    [
        condition.downtime_reason_model,
        condition.efficiency_change_points,
        condition.power_imputation,
        condition.stop_risk_model,
        condition.throughput_forecast,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_plant, model):
    assert model(spark, empty_plant).isEmpty()
