"""Tests that compare model fits and sketches against NumPy reference implementations."""

import math

import numpy as np
import pytest

from orelens.functions.measures import CONDITION_SENSORS, SENSORS
from orelens.models import baselines, modes, power
from orelens.plans.report import SKETCH_TABLE, approx_distinct_readings
from orelens.queries import condition
from tests.compare import assert_same_rows
from tests.plant import create_df, read_export, reading, read_running_telemetry

PLANT_FIXTURES = ["awkward_plant", "small_plant", "empty_plant"]


@pytest.fixture(params=PLANT_FIXTURES)
def plant(request):
    return request.getfixturevalue(request.param)


def read_finite_values(plant, sensors):
    values_by_group = {
        (machine, sensor): np.sort(rows[sensor][np.isfinite(rows[sensor])])
        for machine, rows in read_running_telemetry(plant).groupby("equipment_id")
        for sensor in sensors
    }
    return {group: values for group, values in values_by_group.items() if len(values)}


def rank_error(sorted_values, estimate, quantile):
    ranks = np.flatnonzero(sorted_values == estimate) + 1
    return np.abs(ranks - quantile * len(sorted_values)).min()


def reference_sigma_clip(values, max_rounds=20):
    inliers, rounds = values, 0
    while rounds < max_rounds and inliers.min() < inliers.max():
        next_inliers = inliers[
            np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, rounds = next_inliers, rounds + 1
    return (
        len(values),
        len(inliers),
        rounds,
        inliers.mean(),
        inliers.std(ddof=1) if len(inliers) > 1 else None,
    )


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 20, abs_residuals**2 / 2, 20 * (abs_residuals - 10)
    ).mean()


def minimize_convex(objective, low, high):
    for _ in range(45):
        left = low + 0.45 * (high - low)
        right = high - 0.45 * (high - low)
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def assert_minimizes_huber_loss(fits, points):
    points_by_machine = {
        machine: (rows.throughput_tph.to_numpy(), rows.power_kw.to_numpy())
        for machine, rows in points.groupby("equipment_id")
        if len(rows) >= 30 and rows.throughput_tph.nunique() > 1
    }
    assert sorted(fit.equipment_id for fit in fits) == sorted(points_by_machine)
    for fit in fits:
        tph, kw = points_by_machine[fit.equipment_id]

        def min_loss_at_slope(slope, tph=tph, kw=kw):
            offsets = kw - slope * tph
            return minimize_convex(
                lambda intercept: huber_loss(offsets - intercept),
                offsets.min(),
                offsets.max(),
            )

        assert fit.samples == len(tph)
        residuals = kw - fit.idle_kw - fit.kw_per_tph * tph
        assert fit.mean_loss == pytest.approx(huber_loss(residuals))
        assert (
            fit.mean_loss
            <= 1.0001 * minimize_convex(min_loss_at_slope, -200, 200) + 1e-9
        )


def test_sigma_clipping(spark, plant):
    groups = read_finite_values(plant, CONDITION_SENSORS)
    expected = [
        (*group, *reference_sigma_clip(values)) for group, values in groups.items()
    ]
    assert_same_rows(condition.sigma_clipped_baseline(spark, plant), expected)


@pytest.mark.parametrize("split", [False, True], ids=["in tasks", "in passes"])
def test_sigma_clipping_stops_at_convergence_or_max_rounds(spark, request, split):
    if split:
        request.getfixturevalue("as_if_huge")
    noise = np.random.default_rng(1).normal(60, 0.01, 300)
    groups = {
        "long tail": np.append(noise, 10.0 ** np.arange(2, 9)),
        "one spike": np.append(noise, [-9999]),
        "ends flat": np.append([0.1] * 2000, noise[:50]),
        "single": np.array([5.0]),
    }
    rows = [
        reading(None, machine, temperature_c=value, pressure_kpa=math.nan)
        for machine, values in groups.items()
        for value in values
    ]
    expected = [
        (m, "temperature_c", *reference_sigma_clip(values, 5))
        for m, values in groups.items()
    ]
    assert_same_rows(
        baselines.sigma_clipped_baseline(create_df(spark, rows), max_rounds=5), expected
    )


def test_mahalanobis_distances(spark, plant):
    expected = []
    readings = read_running_telemetry(plant, *SENSORS).dropna(subset="reading_ts")
    for machine, rows in readings.groupby("equipment_id"):
        values = rows[list(SENSORS)]
        if (
            len(rows) < 50
            or values.nunique().min() < 2
            or np.linalg.det(values.corr()) < 1e-6
        ):
            continue
        centred = (values - values.mean()).to_numpy()
        sq_distances = (centred @ np.linalg.inv(values.cov()) * centred).sum(axis=1)
        scored = zip(rows.reading_ts, values.to_numpy(), sq_distances, strict=True)
        expected += [
            (machine, ts, *features, sq_dist)
            for ts, features, sq_dist in scored
            if sq_dist > 18.467
        ]
    assert_same_rows(condition.multivariate_anomalies(spark, plant), expected)


def test_robust_power_curve_minimizes_huber_loss(spark, plant):
    fits = condition.robust_power_curve(spark, plant).collect()
    assert_minimizes_huber_loss(
        fits, read_running_telemetry(plant, "throughput_tph", "power_kw")
    )


def test_robust_power_curve_minimizes_huber_loss_for_large_groups(spark, as_if_huge):
    rng = np.random.default_rng(2)
    tph = rng.uniform(0, 500, 200)
    spikes = np.where(rng.random(200) < 0.2, 2000, 0)
    kw_by_machine = {
        "exact": 100 + 2 * tph,
        "glitchy": rng.normal(300 + 3 * tph, 10) + spikes,
    }
    rows = [
        reading(0, m, x, y)
        for m, kw in kw_by_machine.items()
        for x, y in zip(tph, kw, strict=True)
    ]
    points = create_df(spark, rows + rows[-1:] * 9 + [reading(0, "one load")] * 50)
    assert_minimizes_huber_loss(
        power.robust_power_curve(points).collect(), points.toPandas()
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, plant):
    groups = read_finite_values(plant, SENSORS)
    rows = condition.approx_sensor_quantiles(spark, plant).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*g, len(v)) for g, v in groups.items()
    )
    for row in rows:
        assert list(row[3:]) == sorted(row[3:])
        for estimate, quantile in zip(row[3:], [0.01, 0.5, 0.95, 0.99], strict=True):
            assert (
                rank_error(groups[row[:2]], estimate, quantile)
                <= 0.002 * row.samples + 1
            )


def test_outlier_fences_use_iqr_and_give_exact_counts(spark, plant):
    groups = read_finite_values(plant, CONDITION_SENSORS)
    rows = condition.approx_outlier_fences(spark, plant).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*g, len(v)) for g, v in groups.items()
    )
    for row in rows:
        values = groups[row[:2]]
        margin = 3 * (row.q3 - row.q1)
        max_rank_error = max(
            rank_error(values, row.q1, 0.25), rank_error(values, row.q3, 0.75)
        )
        assert max_rank_error <= 0.01 * row.samples + 1
        assert (row.low_limit, row.high_limit) == (row.q1 - margin, row.q3 + margin)
        assert (
            row.outliers == ((values < row.low_limit) | (values > row.high_limit)).sum()
        )


def test_distinct_counts_are_within_five_percent(spark, plant, store):
    key_cols = ["reading_ts", "equipment_id"]
    readings = read_export(plant).dropna(subset=key_cols)
    readings_by_day = dict(iter(readings.groupby(readings.load_ts.dt.date)))
    estimates = approx_distinct_readings(spark, plant, store.location).collect()
    assert store.table(SKETCH_TABLE).read().count() == len(readings_by_day)
    assert [row.load_day for row in estimates] == (
        [*readings_by_day, None] if readings_by_day else []
    )
    for row in estimates:
        rows = readings_by_day.get(row.load_day, readings)
        assert row.row_count == len(rows)
        exact_counts = (
            len(rows.drop_duplicates(key_cols)),
            rows.equipment_id.nunique(),
        )
        assert row[2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_operating_modes_converge_and_are_no_worse_than_fixed_thresholds(spark, plant):
    points = condition.operating_modes(spark, plant).toPandas()
    by_machine = read_running_telemetry(plant, "throughput_tph", "power_kw").groupby(
        "equipment_id"
    )
    eligible = by_machine.filter(
        lambda rows: len(rows) >= 100 and rows.throughput_tph.mean() > 0
    )
    assert len(points) == len(eligible)
    if eligible.empty:
        return
    relative_tph = (
        eligible.throughput_tph
        / by_machine.throughput_tph.transform("mean")[eligible.index]
    )
    assert np.sort(points.relative_tph) == pytest.approx(np.sort(relative_tph))

    xy = points[["relative_tph", "relative_kw"]]
    centroids = xy.groupby(points.mode_no).mean()
    assert list(centroids.sort_values("relative_tph").index) == [1, 2, 3]
    nearest = ((xy.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert (nearest == points.mode_no).mean() >= 0.99

    def compute_inertia(labels):
        return ((xy - xy.groupby(labels).transform("mean")) ** 2).to_numpy().sum()

    assert (
        compute_inertia(points.mode_no)
        <= compute_inertia(np.digitize(xy.relative_tph, [0.3, 0.85])) + 1e-9
    )


@pytest.mark.parametrize(
    ("loads", "found"), [([100.0], [1]), ([95.0, 100.0, 110.0], [1, 2, 3])]
)
def test_modes_are_detected_when_fixed_thresholds_yield_one_cluster(
    spark, loads, found
):
    points = modes.operating_modes(
        create_df(spark, [reading(0, tph=tph) for tph in loads * 100])
    )
    labels = (
        points.select("relative_tph", "mode_no")
        .distinct()
        .orderBy("relative_tph")
        .collect()
    )
    assert [row.mode_no for row in labels] == found
