"""Boundary tests with hand-calculated results, at and just beyond each query's thresholds."""

import math
from datetime import UTC, datetime, timedelta
from functools import partial
from statistics import stdev

import pytest

from orelens.queries import condition, downtime, kpis, quality, series, workings
from orelens.sources.schemas import (
    AUDIT_LOG,
    BENCHMARKS,
    DOWNTIME,
    EQUIPMENT,
    PRICES,
    TELEMETRY,
)
from tests.compare import assert_same_rows
from tests.plant import (
    DAY,
    timestamp_at,
    make_benchmark,
    make_downtime_event,
    reading,
    registered,
    write_exports,
)


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a query on a plant export containing only the given rows."""
    return lambda query, tables: query(
        spark, write_exports(tmp_path_factory.mktemp("plant"), tables)
    )


def day(offset):
    return DAY + timedelta(days=offset)


def test_resample_forward_fills_at_most_six_slots_across_midnight(ask):
    readings = [
        reading(1430, tph=100.0),
        reading(1434.9, tph=1000.0),
        reading(1434, tph=1000.1),
    ]
    readings += [reading(1435, tph=None, kw=900.0), reading(2000)]
    resampled_rows = ask(series.resample_five_minutes, {TELEMETRY: readings}).collect()
    values_by_slot = {row.slot_ts: row[2:] for row in resampled_rows}
    assert len(values_by_slot) == 2 * 288
    assert [
        values_by_slot[timestamp_at(minute)]
        for minute in (1425, 1430, 1435, 1460, 1465, 1470)
    ] == [
        (0, None, None, False),
        (3, 550, 600, False),
        (1, 550, 900, True),
        (0, 550, 900, True),
        (0, None, 900, True),
        (0, None, None, False),
    ]


def test_stuck_sensor_requires_twelve_identical_nonzero_values(ask):
    readings = [
        reading(
            600 * n,
            tph=0.0,
            kw=9e3,
            temperature_c=float(n),
            pressure_kpa=1.0 if n else 2.0,
        )
        for n in range(12)
    ]
    readings += [
        reading(0, tph=0.0, kw=1.0, pressure_kpa=1.0),
        reading(7, kw=1.0, status=0),
    ]
    expected = [("A", "power_kw", timestamp_at(0), timestamp_at(6600), 9000, 12)]
    assert_same_rows(ask(quality.stuck_sensors, {TELEMETRY: readings}), expected)


def test_status_runs_prefer_running_on_ties_and_ignore_unknown_statuses(ask):
    statuses = [
        (0, 1),
        (5, 0),
        (5, 1),
        (10, None),
        (15, 2),
        (3000, 1),
        *[(3005, 0)] * 2,
        (3010, 1),
    ]
    runs_df = ask(
        downtime.status_runs, {TELEMETRY: [reading(n, status=s) for n, s in statuses]}
    )
    expected = [
        ("A", timestamp_at(0), timestamp_at(3000), 1, 3, timestamp_at(3005)),
        ("A", timestamp_at(3005), timestamp_at(3005), 0, 1, timestamp_at(3010)),
        ("A", timestamp_at(3010), timestamp_at(3010), 1, 1, None),
    ]
    assert_same_rows(runs_df, expected)


def test_outages_merge_only_overlapping_or_adjacent_intervals(ask):
    intervals = [
        (0, 100),
        (0, 100),
        (10, 20),
        (100, 1500),
        (1500.01, 1600),
        (1700, 1700),
        (1900, 1800),
    ]
    outages_df = ask(
        downtime.merged_outages,
        {DOWNTIME: [make_downtime_event(*interval) for interval in intervals]},
    )
    expected = [
        ("A", timestamp_at(0), timestamp_at(1500), 1500, 4),
        ("A", timestamp_at(1500.01), timestamp_at(1600), 99.99, 1),
    ]
    assert_same_rows(outages_df, expected)


def test_rolling_hour_excludes_reading_exactly_one_hour_old(ask):
    rates = [(1400, 300.0), (1459.99, 0.0), (1459.99, 0.0), (1460, 0.0), (1461, -1.0)]
    rolling_df = ask(
        series.rolling_hour_energy, {TELEMETRY: [reading(n, tph=t) for n, t in rates]}
    )
    expected = [
        ("A", timestamp_at(1400), 1, 300, 600, 2),
        ("A", timestamp_at(1459.99), 3, 100, 600, 6),
        ("A", timestamp_at(1460), 3, 0, 600, None),
    ]
    assert_same_rows(rolling_df, expected)


def test_cusum_alarms_on_temperature_shift_and_resets(ask):
    temperatures = [40.0] * 32 + [50.0] * 8
    readings = [
        reading(60 * n, temperature_c=value) for n, value in enumerate(temperatures)
    ]
    readings += [
        reading(60 * n, "B", temperature_c=value)
        for n, value in enumerate(temperatures[-23:])
    ]
    four_hour_cusum = 4 * (8 / stdev(temperatures) - 0.5)
    expected = [
        ("A", timestamp_at(60 * hour), 50, four_hour_cusum) for hour in (35, 39)
    ]
    assert_same_rows(ask(condition.temperature_cusum, {TELEMETRY: readings}), expected)


def test_energy_cost_uses_latest_price_as_of_each_day(ask):
    readings = [reading(-1440), reading(0), reading(1440, tph=0.0), reading(2880)]
    price_history = [(0, 100.0), (0, -20.0), (1, math.nan), (2, 200.0), (3, 999.0)]
    prices = [
        {"price_date": day(n), "usd_per_mwh": price} for n, price in price_history
    ]
    expected = [
        (day(-1), "A", 10, 50, None, None, None, None),
        (day(0), "A", 10, 50, day(0), 40, 2, 0.2),
        (day(1), "A", 0, 50, day(0), 40, 2, None),
        (day(2), "A", 10, 50, day(2), 200, 10, 1),
    ]
    assert_same_rows(
        ask(kpis.energy_cost_daily, {TELEMETRY: readings, PRICES: prices}), expected
    )


def test_rolling_ratio_is_null_when_throughput_sums_to_zero(ask):
    readings = [reading(n, tph=tph) for n, tph in enumerate([100.0, 200.0, -300.0])]
    series_df = ask(workings.all_machine_series, {TELEMETRY: readings})
    expected = [(timestamp_at(0), 6), (timestamp_at(1), 4), (timestamp_at(2), None)]
    assert_same_rows(series_df.select("reading_ts", "roll_spec_energy_kwhpt"), expected)


def test_date_only_key_parses_as_midnight_and_age_is_relative_to_today(ask):
    keys = ["2024-03-09|A", "2024-03-09 00:01:30|A|fact_telemetry", "null|A"]
    created_ts = datetime.now(UTC).replace(tzinfo=None) - timedelta(days=3)
    audit_rows = [
        {"dq_id": n, "record_key": key, "created_ts": created_ts}
        for n, key in enumerate(keys)
    ]
    times_df = ask(workings.finding_times, {AUDIT_LOG: audit_rows})
    assert_same_rows(
        times_df, [(0, timestamp_at(0)), (1, timestamp_at(1.5)), (2, None)]
    )
    age_days = ask(workings.finding_ages, {AUDIT_LOG: audit_rows}).first().age_days
    assert 3 <= age_days <= (datetime.now(UTC).date() - created_ts.date()).days


def test_period_metrics_count_each_day_once_with_multiple_benchmarks(ask):
    tables = {
        TELEMETRY: [reading(0), reading(1440)],
        EQUIPMENT: [registered()],
        BENCHMARKS: [make_benchmark(), make_benchmark(min_tph=1.0)],
    }
    assert_same_rows(ask(workings.period_metrics, tables), [(2, 4, 100, 40, 5)])
    assert ask(workings.period_metrics, {}).isEmpty()


def test_effectiveness_and_losses_sum_to_100_percent(ask):
    readings = [
        reading(0),
        reading(5, tph=2e3),
        reading(10, status=0),
        reading(15, status=None),
    ]
    readings += [reading(0, "B", status=0), reading(0, "C"), reading(0, "D", status=0)]
    equipment = [registered("A", nameplate=150), registered("C", nameplate=0)]
    expected = [
        (DAY, "A", 150, 50, 80, 40, 50, 10, 3),
        (DAY, "B", None, 0, None, 0, 100, 0, 1),
        (DAY, "C", None, 100, None, None, 0, None, None),
        (DAY, "D", None, 0, None, 0, 100, 0, 2),
    ]
    result_df = ask(
        kpis.equipment_effectiveness, {TELEMETRY: readings, EQUIPMENT: equipment}
    )
    assert_same_rows(result_df, expected)


def test_orphan_id_suggestions_normalize_only_case_and_padding(ask):
    padded_id = "\tmü-1\N{NO-BREAK SPACE}"
    tables = {
        TELEMETRY: [
            reading(0, machine)
            for machine in (padded_id, "Mü-1", "MÜ-11", "b", "", None)
        ],
        DOWNTIME: [make_downtime_event(0, 5, padded_id)],
        EQUIPMENT: [
            registered(machine)
            for machine in ("MÜ-1", "Mü-1", "B", "B ", "B", " ", None)
        ],
    }
    expected = [
        (padded_id, 2, 2, "Mü-1"),
        ("MÜ-11", 1, 0, None),
        ("b", 1, 2, "B"),
        ("", 1, 0, None),
    ]
    assert_same_rows(ask(quality.orphan_id_suggestions, tables), expected)


def test_backtest_matches_alarms_to_stops_within_next_two_hours(ask):
    history = [reading(-1, temperature_c=value) for value in [39.0, 41.0] * 15 + [40.0]]
    alarms = [(0, 42.5), (100, 35.5), (100, 42.5), (500, 42.5), (879.99, 42.5)]
    tables = {
        TELEMETRY: history + [reading(n, temperature_c=value) for n, value in alarms],
        DOWNTIME: [
            *(make_downtime_event(n, n + 5) for n in (-1, 120, 120, 500, 1000)),
            make_downtime_event(120, 125, "B"),
        ],
    }
    result_df = ask(partial(condition.zscore_backtest, cutoff=DAY), tables)
    assert result_df.count() == 16
    expected = [
        (2, 4, 2, 3, 1, 120),
        (3, 1, 1, 3, 1, 20),
        (4, 1, 1, 3, 1, 20),
        (5, 0, 0, 3, 0, None),
    ]
    assert_same_rows(result_df.filter("stops > 0").drop("sensor"), expected)
