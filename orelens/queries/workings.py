"""Diagnostic queries that expose intermediate report steps, for debugging unexpected values."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.functions.clock import DateLike, day_of, start_of_day, utc_now
from orelens.functions.measures import (
    MACHINE_KEY,
    READING_KEY,
    VALID_RANGES,
    has_key,
    is_running,
)
from orelens.functions.numbers import finite, null_to_false
from orelens.functions.text import parse_date, parse_timestamp, record_key
from orelens.operators import audits, kpis, selection, series
from orelens.operators.integrity import violates_any_rule
from orelens.operators.skew import join_stored_table
from orelens.queries.downtime import dashboard_downtime, downtime_summary
from orelens.queries.kpis import daily_kpis, equipment_kpis, latest_day
from orelens.scratch import materialize
from orelens.sources.schemas import (
    AUDIT_LOG,
    BENCHMARKS,
    DOWNTIME,
    EQUIPMENT,
    TELEMETRY,
)
from orelens.sources.store import Store

# Report input selection.


def default_selection(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest day and the lowest registered equipment ID."""
    first_machine = (
        Store(spark, location).read(EQUIPMENT).agg(F.min("equipment_id")).scalar()
    )
    return latest_day(spark, location).withColumn("equipment_id", first_machine)


def report_shapes(spark: SparkSession, location: str) -> DataFrame:
    """Return row counts and columns of three reports for the latest, next and an invalid day.

    A day without data is not an error: the report is empty but keeps its usual columns.
    """
    latest_date = Store(spark, location).latest_day(TELEMETRY)
    next_date = latest_date and latest_date + timedelta(days=1)
    probes = {
        "latest_day": latest_date,
        "next_day": next_date,
        "invalid_day": "no-date",
    }
    shape_dfs = []
    for report in (daily_kpis, downtime_summary, dashboard_downtime):
        for probe, day in probes.items():
            report_df = report(spark, location, day).drop("day")
            shape_df = report_df.agg(
                F.lit(report.__name__).alias("report"),
                F.lit(probe).alias("probe"),
                F.count("*").alias("row_count"),
                F.lit(",".join(report_df.columns)).alias("column_names"),
            )
            shape_dfs.append(shape_df)
    return reduce(DataFrame.union, shape_dfs)


def distinct_machine_areas(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct equipment ID and area pairs in the readings, to reveal misspellings."""
    return _load_readings(spark, location).select("equipment_id", "area").distinct()


def readings_on_day(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return all readings for one day, defaulting to the latest."""
    if day is None:
        day = Store(spark, location).latest_day(TELEMETRY)
    return _load_readings(spark, location, day)


def readings_of_machine(
    spark: SparkSession,
    location: str,
    day: DateLike | None = None,
    machine: str | None = None,
) -> DataFrame:
    """Return all readings for one machine, defaulting to the one with the most readings in a day."""
    readings = _load_readings(spark, location, day)
    if machine is None:
        machine = (
            selection.busiest_machine_day(readings).select("equipment_id").scalar()
        )
    return readings.filter(F.col("equipment_id") == machine)


def readings_of_machines(
    spark: SparkSession, location: str, machines: Sequence[str] | None = None
) -> DataFrame:
    """Return all readings for the given machines, defaulting to those with benchmarks."""
    readings = _load_readings(spark, location)
    if machines is None:
        return selection.filter_registered(
            readings, Store(spark, location).read(BENCHMARKS)
        )
    return selection.filter_by_machines(readings, machines)


def registered_readings(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return the readings of registered machines, which are the only ones the dashboard shows."""
    equipment = Store(spark, location).read(EQUIPMENT)
    return selection.filter_registered(_load_readings(spark, location, day), equipment)


def readings_with_thresholds(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Left join each reading to all its machine's benchmark rows; thresholds are null if unmatched."""
    thresholds = (finite(name).alias(name) for name in kpis.THRESHOLDS)
    benchmarks = (
        Store(spark, location).read(BENCHMARKS).select("equipment_id", *thresholds)
    )
    readings = _load_readings(spark, location, day)
    readings = readings.select(*MACHINE_KEY, *readings.drop(*MACHINE_KEY).columns)
    return join_stored_table(readings, benchmarks, "equipment_id", "left")


def benchmarked_readings(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return reading-benchmark pairs with both thresholds set, as the daily KPIs require."""
    return readings_with_thresholds(spark, location, day).dropna(
        subset=list(kpis.THRESHOLDS)
    )


def targets_by_machine(spark: SparkSession, location: str) -> DataFrame:
    """Return the benchmark rows sorted by machine, so that duplicates are adjacent."""
    return selection.replace_nan_with_null(
        Store(spark, location).read(BENCHMARKS)
    ).orderBy("equipment_id")


def downtime_log(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return downtime events sorted by machine and start time."""
    events = selection.replace_nan_with_null(Store(spark, location).read(DOWNTIME, day))
    return events.orderBy("equipment_id", "start_ts")


# Per-reading measures.


def reading_rates(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Select the throughput and power rates used to compute totals, as ``tph`` and ``kw``."""
    rates = [finite("throughput_tph").alias("tph"), finite("power_kw").alias("kw")]
    return _load_readings(spark, location, day).select(*READING_KEY, *rates)


def interval_quantities(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Compute the tons and kWh for each reading's interval."""
    return series.with_interval_quantities(_load_readings(spark, location, day))


def running_flags(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return each reading's running flag: 1 for status 1, and 0 for any other status or null."""
    running_flag = null_to_false(is_running()).cast("int").alias("running")
    return _load_readings(spark, location, day).select(
        *READING_KEY, "status", running_flag
    )


def rolling_sums(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return the two rolling sums used for the report's energy per ton."""
    return series.rolling_totals(_load_readings(spark, location, day))


def dashboard_rolling_sums(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return the two rolling sums for the dashboard's energy per ton (minimum three values)."""
    readings = _load_readings(spark, location, day)
    return series.rolling_totals(readings, min_values=series.DASHBOARD_MIN_VALUES)


def all_machine_series(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return the report time series for all machines, including unregistered ones."""
    return series.report_series(_load_readings(spark, location, day))


# Daily aggregations.


def machine_day_measures(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Aggregate all measures per machine and day, before any equipment or benchmark join."""
    return kpis.machine_days(Store(spark, location).read(TELEMETRY, day))


def reading_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count readings per machine and day (the utilization denominator). A complete day has 288."""
    return _select_measures(spark, location, "readings")


def running_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count readings with running status per machine and day (the utilization numerator)."""
    return (
        running_flags(spark, location)
        .filter(has_key())
        .groupBy(day_of("reading_ts").alias("day"), "equipment_id")
        .agg(F.sum("running").alias("running_readings"))
    )


def daily_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Return the percentage of received readings with running status, per machine and day."""
    return _select_measures(spark, location, "utilization_pct")


def mean_throughput(spark: SparkSession, location: str) -> DataFrame:
    """Return mean throughput, ignoring missing values but including readings while stopped."""
    return _select_measures(spark, location, "avg_tph")


def totals_or_null(spark: SparkSession, location: str) -> DataFrame:
    """Return tons and kWh as shown in the summary: null for a day without values."""
    return _select_measures(spark, location, "total_tons", "total_kwh")


def totals_or_zero(spark: SparkSession, location: str) -> DataFrame:
    """Return tons and kWh as shown in the KPI table: 0 for a day without values."""
    return totals_or_null(spark, location).fillna(0.0)


def energy_per_ton(spark: SparkSession, location: str) -> DataFrame:
    """Return daily kWh per ton, or null when the tonnage is zero."""
    return _select_measures(spark, location, "specific_energy_kwhpt")


def threshold_checks(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return each target flag with the metric and threshold it is derived from."""
    daily_df = machine_day_measures(spark, location, day)
    joined_df = kpis.with_thresholds(
        daily_df, Store(spark, location).read(BENCHMARKS), True
    )
    metric_columns = ["avg_tph", "specific_energy_kwhpt"]
    return joined_df.select(
        "day", "equipment_id", *metric_columns, *kpis.THRESHOLDS, *kpis.target_flags()
    )


def period_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate fleet metrics across all stored days; the result is empty if there are no KPI rows.

    A machine with multiple threshold pairs has multiple KPI rows per day.
    """
    kpis_df = materialize(equipment_kpis(spark, location))
    machine_day_count = kpis_df.agg(F.count_distinct("day", "equipment_id")).scalar()
    metrics_df = kpis.fleet_metrics(kpis_df, by=()).withColumnRenamed(
        "equipment_count", "kpi_rows"
    )
    return metrics_df.filter("kpi_rows > 0").select(
        machine_day_count.alias("machine_days"), "*"
    )


def header_metrics(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return the daily fleet metrics with their formatted text for the dashboard header."""
    return kpis.header_metrics(equipment_kpis(spark, location, day))


# Audit findings and their lineage to source readings.


def readings_out_of_range(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return one row per reading that violates any range rule."""
    readings = Store(spark, location).read(TELEMETRY, day)
    return selection.replace_nan_with_null(
        readings.filter(violates_any_rule(readings, VALID_RANGES))
    )


def range_finding_per_reading(spark: SparkSession, location: str) -> DataFrame:
    """Return one finding per out-of-range reading, before deduplication by key."""
    return audits.to_reading_findings(
        readings_out_of_range(spark, location), F.lit("out_of_range")
    )


def pending_findings(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Dry-run the audit, returning its findings without writing them to the log."""
    return audits.audit_readings(Store(spark, location).read(TELEMETRY, day))


def reading_times_as_text(spark: SparkSession, location: str) -> DataFrame:
    """Format each distinct reading timestamp as it appears in the audit log, for log searches."""
    timestamps_df = (
        _load_readings(spark, location).select("reading_ts").dropna().distinct()
    )
    return timestamps_df.withColumn("reading_text", F.col("reading_ts").cast("string"))


def reading_keys(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Return each reading's record key, the join key between audit findings and readings."""
    key = record_key(*READING_KEY).alias("record_key")
    return _load_readings(spark, location, day).select(*READING_KEY, key)


def findings_per_key_day(spark: SparkSession, location: str) -> DataFrame:
    """Count audit log entries by the unparsed date prefix of their record key."""
    by_day = (
        Store(spark, location).read(AUDIT_LOG).groupBy(_key_day().alias("day_text"))
    )
    return by_day.agg(F.count("*").alias("entries"))


def finding_days(spark: SparkSession, location: str) -> DataFrame:
    """Parse the reading date from each audit log entry's record key, or null if it has none."""
    audit_log = Store(spark, location).read(AUDIT_LOG)
    return audit_log.select("dq_id", parse_date(_key_day()).alias("day"))


def finding_times(spark: SparkSession, location: str) -> DataFrame:
    """Parse the reading timestamp from each audit log entry's record key, or null if it has none.

    Older loads wrote midnight timestamps as date-only strings.
    """
    timestamp_str = F.substring_index("record_key", "|", 1)
    reading_ts = F.coalesce(
        parse_timestamp(timestamp_str), start_of_day(parse_date(timestamp_str))
    )
    return (
        Store(spark, location)
        .read(AUDIT_LOG)
        .select("dq_id", reading_ts.alias("reading_ts"))
    )


def finding_ages(spark: SparkSession, location: str) -> DataFrame:
    """Return the age of each audit log entry in days."""
    age_days = F.date_diff(day_of(utc_now()), day_of("created_ts"))
    return (
        Store(spark, location)
        .read(AUDIT_LOG)
        .select("dq_id", age_days.alias("age_days"))
    )


def _load_readings(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    return selection.replace_nan_with_null(Store(spark, location).read(TELEMETRY, day))


def _select_measures(spark: SparkSession, location: str, *names: str) -> DataFrame:
    return machine_day_measures(spark, location).select("day", "equipment_id", *names)


def _key_day() -> Column:
    return F.substring("record_key", 1, len("yyyy-MM-dd"))
