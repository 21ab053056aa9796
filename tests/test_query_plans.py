"""Tests for physical plan properties that affect performance at scale."""

import pytest

from orelens.operators.quality import best_per_key
from orelens.queries import condition, downtime, kpis, quality, series
from orelens.sources.schemas import BENCHMARKS, TELEMETRY
from orelens.sources.store import Store
from tests.compare import get_query_plan
from tests.plant import DAY, make_benchmark, create_df, reading


def test_daily_query_prunes_partitions_and_columns(spark, store):
    store.write(TELEMETRY, create_df(spark, [reading(0), reading(1440)]))
    store.write(BENCHMARKS, create_df(spark, [make_benchmark()], BENCHMARKS))
    kpis_df = kpis.daily_kpis(spark, store.location, DAY)
    (file,) = (file for file in kpis_df.inputFiles() if TELEMETRY.name in file)
    assert f"/day={DAY}/" in file
    assert "temperature_c" not in get_query_plan(kpis_df, "formatted")


def test_equipment_filter_is_pushed_down_to_scan(spark, awkward_plant):
    plan = get_query_plan(
        series.fetch_timeseries(spark, awkward_plant, DAY, "B"), "formatted"
    )
    assert "EqualTo(equipment_id,B)" in plan


def test_range_checks_use_one_scan_and_no_shuffle(spark, awkward_plant):
    plan = get_query_plan(quality.check_ranges(spark, awkward_plant))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        downtime.equipment_reliability,
        downtime.status_downtime_agreement,
        downtime.status_runs,
        quality.cadence_gaps,
        quality.cleaned_kpi_comparison,
        quality.quality_scorecard,
        quality.stuck_sensors,
        series.resample_five_minutes,
        series.rolling_hour_energy,
        series.time_weighted_totals,
    ],
)
def test_time_series_queries_use_one_shuffle_and_no_python_udfs(
    spark, awkward_plant, query
):
    plan = get_query_plan(query(spark, awkward_plant))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        condition.zscore_anomalies,
        downtime.lost_production,
        kpis.daily_kpis,
        kpis.fleet_metrics,
        quality.mark_duplicates,
        series.dashboard_timeseries,
    ],
)
def test_queries_do_not_force_broadcast_or_cartesian_joins(
    spark, awkward_plant, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(query(spark, awkward_plant))
    assert "Broadcast" not in plan
    assert "Cartesian" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_plant):
    readings = Store(spark, awkward_plant).read(TELEMETRY)
    latest_df = best_per_key(readings, ["equipment_id"], ["load_ts"])
    for ranked_df in (latest_df, kpis.worst_energy_ranking(spark, awkward_plant)):
        limit_nodes = [
            line
            for line in get_query_plan(ranked_df).splitlines()
            if "WindowGroupLimit" in line
        ]
        assert any(line.endswith("Partial") for line in limit_nodes)
