"""Check that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import inspect
from importlib import resources

import pytest

from orelens.plans import audit, dashboard, load, report, upkeep
from orelens.queries import (
    condition,
    downtime,
    kpis,
    prepared,
    quality,
    series,
    workings,
)
from tests.compare import run_duckdb_query, assert_same_rows, load_reference_sql


def find_queries_with_sql(*modules):
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and load_reference_sql(function)
    ]


REPORT_QUERIES = find_queries_with_sql(
    kpis, downtime, quality, series, condition, prepared
)
JOB_QUERIES = find_queries_with_sql(audit, dashboard, load, report, upkeep)
INTERMEDIATE_QUERIES = find_queries_with_sql(workings)

SIZE_SENSITIVE_QUERIES = [
    audit.telemetry_quarantine,
    condition.rolling_zscore_anomalies,
    condition.zscore_anomalies,
    condition.zscore_backtest,
    downtime.downtime_by_reason,
    downtime.equipment_reliability,
    downtime.merged_outages,
    downtime.outage_cascades,
    downtime.reading_before_downtime,
    downtime.status_downtime_agreement,
    downtime.status_runs,
    kpis.equipment_effectiveness,
    quality.audit_downtime,
    quality.cadence_gaps,
    quality.cleaned_kpi_comparison,
    quality.mark_duplicates,
    quality.quality_scorecard,
    quality.stuck_sensors,
    series.dashboard_timeseries,
    series.fetch_timeseries,
    series.resample_five_minutes,
    series.rolling_hour_energy,
    series.time_weighted_totals,
    workings.readings_with_thresholds,
    workings.registered_readings,
]


def assert_matches_duckdb(spark, query, plant_dir):
    assert_same_rows(
        query(spark, plant_dir), run_duckdb_query(plant_dir, load_reference_sql(query))
    )


@pytest.mark.parametrize("query", REPORT_QUERIES + JOB_QUERIES + INTERMEDIATE_QUERIES)
def test_matches_duckdb_on_edge_cases(spark, awkward_plant, query):
    assert_matches_duckdb(spark, query, awkward_plant)


@pytest.mark.parametrize("query", REPORT_QUERIES + JOB_QUERIES)
def test_matches_duckdb_on_plant_export(spark, small_plant, query):
    assert_matches_duckdb(spark, query, small_plant)


@pytest.mark.parametrize("query", REPORT_QUERIES + JOB_QUERIES)
def test_matches_duckdb_on_empty_tables(spark, empty_plant, query):
    assert_matches_duckdb(spark, query, empty_plant)


def test_every_sql_file_has_a_tested_query():
    sql_dirs = (
        resources.files(package) / "sql"
        for package in ("orelens.queries", "orelens.plans")
    )
    sql_files = {file.name for sql_dir in sql_dirs for file in sql_dir.iterdir()}
    assert sql_files == {
        f"{query.__name__}.sql"
        for query in REPORT_QUERIES + JOB_QUERIES + INTERMEDIATE_QUERIES
    }
