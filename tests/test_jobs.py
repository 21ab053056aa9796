"""Tests for the tables and export files written by the batch jobs."""

import csv
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orelens.plans import audit, dashboard, report, retention, upkeep
from orelens.plans.dashboard import Status
from orelens.queries.workings import pending_findings
from orelens.sources.schemas import AUDIT_LOG, EQUIPMENT, TELEMETRY
from orelens.sources.store import Store, Table
from tests.compare import assert_same_rows
from tests.plant import DAY, timestamp_at, create_df, reading, registered, write_exports


@pytest.fixture
def fail_to_publish(monkeypatch):
    """Return a job runner that injects a failure just before a write to the named table is published."""
    original_publish = Table._publish

    def run_with_failure(table_name, job):
        def publish_or_fail(table, *args):
            if table.path.endswith(table_name):
                raise OSError("the cluster went away")
            original_publish(table, *args)

        with monkeypatch.context() as patcher, pytest.raises(
            OSError, match="went away"
        ):
            patcher.setattr(Table, "_publish", publish_or_fail)
            job()

    return run_with_failure


def read_daily_summary_csv(directory, day=DAY):
    return Path(directory, f"{day}_daily_summary.csv").read_text(encoding="utf-8")


def test_audit_preserves_existing_entries_and_timestamps_new_ones(
    spark, awkward_plant, store
):
    existing_df = Store(spark, awkward_plant).read(AUDIT_LOG)
    started_at = datetime.now(UTC).replace(tzinfo=None)
    log_df = audit.audit_append(spark, awkward_plant, store.location)
    new_df = log_df.exceptAll(existing_df)

    assert existing_df.exceptAll(log_df).isEmpty()
    assert_same_rows(
        new_df.drop("dq_id", "created_ts"), pending_findings(spark, awkward_plant)
    )
    assert log_df.select("dq_id").dropna().distinct().count() == log_df.count()
    (created_ts,) = {row.created_ts for row in new_df.collect()}
    assert started_at <= created_ts <= datetime.now(UTC).replace(tzinfo=None)


def test_orphan_keys_and_failed_constraints_are_logged(spark, awkward_plant, store):
    orphans_df = audit.audit_orphan_keys(spark, awkward_plant, store.location)
    failed_df = audit.audit_constraints(spark, awkward_plant, store.location).filter(
        "failed_rows > 0"
    )
    log_df = store.read(AUDIT_LOG).select("table_name", "check_name", "record_key")
    assert_same_rows(
        log_df.filter(~F.col("check_name").isin("duplicate_key", "out_of_range")),
        [
            (row.table_name, "orphan_key", row.equipment_id)
            for row in orphans_df.collect()
        ]
        + [row[:3] for row in failed_df.collect()],
    )


def test_quarantine_separates_valid_and_rejected_readings(spark, tmp_path, store):
    readings = [
        reading(0, tph=1.0),
        reading(0, tph=2.0),
        reading(0, tph=1e4, load_ts=timestamp_at(99)),
    ]
    readings += [reading(None), reading(0, "Z")]
    plant_dir = write_exports(
        tmp_path, {TELEMETRY: readings, EQUIPMENT: [registered()]}
    )
    audit.telemetry_quarantine(spark, plant_dir, store.location)
    assert [
        row.throughput_tph for row in store.table(audit.CLEAN_TABLE).read().collect()
    ] == [2]
    rejection_reasons = sorted(
        row.verdict for row in store.table(audit.QUARANTINE_TABLE).read().collect()
    )
    assert rejection_reasons == [
        "missing_key",
        "out_of_range",
        "superseded",
        "unknown_equipment",
    ]


def test_daily_export_is_sorted_and_rerun_overwrites_only_requested_day(
    spark, tmp_path
):
    ids = ['say "b", twice', " a ", None, "", "é"]
    readings = [*(reading(0, machine) for machine in ids), reading(2880), reading(None)]
    output_dir = tmp_path / "out"
    report.daily_summary(
        spark, write_exports(tmp_path / "one", {TELEMETRY: readings}), str(output_dir)
    )
    assert read_daily_summary_csv(output_dir).splitlines() == [
        "equipment_id,avg_tph,total_tons,total_kwh,specific_energy_kwhpt",
        *(
            f"{field},120.0,10.0,50.0,5.0"
            for field in ["", '""', " a ", '"say ""b"", twice"', "é"]
        ),
    ]

    updated_plant_dir = write_exports(
        tmp_path / "two", {TELEMETRY: [reading(0, tph=None)]}
    )
    report.daily_summary(spark, updated_plant_dir, str(output_dir), DAY)
    report.daily_summary(
        spark, updated_plant_dir, str(output_dir), DAY + timedelta(days=1)
    )
    assert read_daily_summary_csv(output_dir).splitlines()[1:] == ["A,,,50.0,"]
    visible_files = sorted(
        path.name for path in output_dir.iterdir() if not path.name.startswith(".")
    )
    assert visible_files == [
        "2024-03-09_daily_summary.csv",
        "2024-03-11_daily_summary.csv",
    ]


def test_report_overwrites_only_requested_days_and_machines(spark, tmp_path, store):
    readings = [
        reading(minute, machine) for minute in (9, 0, 5, 1440) for machine in "AB"
    ]
    plant_dir = write_exports(
        tmp_path, {TELEMETRY: readings, EQUIPMENT: [registered("A")]}
    )
    report.daily_report(spark, plant_dir, store.location)
    rerun_df = report.daily_report(
        spark, plant_dir, store.location, machines=["B", "spare"]
    )

    def read_timestamps(day, machine):
        rows = report.read_series(spark, store.location, day, machine).collect()
        return [row.reading_ts for row in rows]

    assert [row.equipment_id for row in rerun_df.collect()] == ["B"] * 4
    assert (
        read_timestamps(DAY, "A")
        == read_timestamps(DAY, "B")
        == [timestamp_at(0), timestamp_at(5), timestamp_at(9)]
    )
    assert read_timestamps(DAY, "spare") == []
    summary = csv.DictReader(read_daily_summary_csv(store.location).splitlines())
    assert [row["equipment_id"] for row in summary] == ["A", "B"]

    no_telemetry_dir = write_exports(
        tmp_path / "emptied", {EQUIPMENT: [registered("A")]}
    )
    assert report.daily_report(spark, no_telemetry_dir, store.location, DAY).isEmpty()
    assert read_timestamps(DAY, "A") == []
    assert read_timestamps(DAY, "B") == [
        timestamp_at(0),
        timestamp_at(5),
        timestamp_at(9),
    ]
    assert read_timestamps(DAY + timedelta(days=1), "A") == [timestamp_at(1440)]


def test_rerun_overwrites_mart(spark, awkward_plant, tmp_path, store):
    report.equipment_day_mart(spark, awkward_plant, store.location)
    plant_dir = write_exports(tmp_path, {TELEMETRY: [reading(0)]})
    report.equipment_day_mart(spark, plant_dir, store.location)
    (file,) = store.table(report.MART_TABLE).read().inputFiles()
    assert f"/day={DAY}/" in file
    report.equipment_day_mart(
        spark, write_exports(tmp_path / "emptied", {}), store.location, DAY
    )
    assert store.table(report.MART_TABLE).read().isEmpty()


def test_availability_check_and_dashboard_report_why_data_is_missing(spark, store):
    def check_status(**filters):
        status = dashboard.check_data_availability(
            spark, store.location, **filters
        ).status
        assert (
            dashboard.DashboardSession(spark, store.location).view(**filters).status
            == status
        )
        return status

    assert check_status() == Status.MISSING_TABLE
    assert dashboard.dashboard_refresh(spark, store.location, store.location).isEmpty()
    assert store.table("dashboard_status").read().collect() == [("missing_table",)]
    store.ensure_tables()
    assert check_status() == Status.EMPTY_TABLE
    store.write(
        TELEMETRY,
        create_df(spark, [reading(0), reading(0), reading(-1440), reading(0, "B")]),
    )
    assert check_status() == Status.NO_EQUIPMENT
    store.write(EQUIPMENT, create_df(spark, [registered(), registered()], EQUIPMENT))
    assert check_status(machines=[]) == Status.NO_EQUIPMENT
    assert check_status(day="2031-01-01") == Status.NO_ROWS
    assert (
        dashboard.check_data_availability(spark, store.location)
        == (check_status(), 2)
        == (Status.OK, 2)
    )


def test_refresh_publishes_every_panel(spark, small_plant, store):
    (summary,) = dashboard.dashboard_refresh(
        spark, small_plant, store.location
    ).collect()

    def collect_panel(name):
        return dashboard.read_panel(spark, store.location, name).collect()

    assert [row.available_day for row in collect_panel("days") if row.is_latest] == [
        summary.day
    ]
    assert collect_panel("header")[0].total_tons_text == f"{summary.total_tons:.2f}"
    assert len(collect_panel("equipment")) > 0
    assert len(collect_panel("kpis")) == summary.equipment_count
    assert {row.equipment_id for row in collect_panel("series")} == {
        summary.series_equipment_id
    }
    assert (
        sum(row.events for row in collect_panel("downtime")) == summary.downtime_count
    )
    for name, (first_key, *_) in dashboard.PANEL_ORDER.items():
        keys = [
            row[first_key] for row in collect_panel(name) if row[first_key] is not None
        ]
        assert keys == sorted(keys)


def test_refresh_prunes_partitions_and_shows_selected_machine(spark, store):
    store.write(
        TELEMETRY,
        create_df(spark, [reading(-1440), reading(0), *[reading(0, "B")] * 2]),
    )
    store.write(
        EQUIPMENT, create_df(spark, [registered("A"), registered("B")], EQUIPMENT)
    )
    # Corrupt the previous day's file so the test fails if that partition is scanned.
    (previous_day_file,) = store.read(TELEMETRY, DAY - timedelta(days=1)).inputFiles()
    Path(previous_day_file.removeprefix("file:")).write_bytes(b"not Parquet")
    summary_df = dashboard.dashboard_refresh(
        spark, store.location, store.location, series_machine="B"
    )
    assert summary_df.select("day", "series_equipment_id", "series_rows").collect() == [
        (DAY, "B", 2)
    ]
    assert dashboard.read_panel(spark, store.location, "days").count() == 2
    assert dashboard.check_data_availability(spark, store.location) == (Status.OK, 3)


def test_session_recomputes_only_panels_whose_filters_or_source_changed(spark, store):
    store.write(TELEMETRY, create_df(spark, [reading(0), reading(0, "B")]))
    store.write(
        EQUIPMENT, create_df(spark, [registered("A"), registered("B")], EQUIPMENT)
    )
    session = dashboard.DashboardSession(spark, store.location)
    initial_view = session.view()

    def get_reused_panels(view):
        return {
            name
            for name, panel in view.unsorted.items()
            if panel is initial_view.unsorted[name]
        }

    other_machine_view = session.view(DAY, series_machine="B")
    assert get_reused_panels(other_machine_view) == {
        "days",
        "equipment",
        "kpis",
        "downtime",
    }
    assert "series" in get_reused_panels(session.view(str(DAY), series_machine="A"))
    store.write(TELEMETRY, create_df(spark, [reading(5)]), "append")
    assert get_reused_panels(session.view()) == {"equipment", "downtime"}
    assert [row.reading_ts for row in session.view().panel("series").collect()] == [
        timestamp_at(0),
        timestamp_at(5),
    ]


def test_retention_counts_readings_exactly_once_after_partial_failure(
    spark, store, fail_to_publish
):
    def archive():
        return retention.archive_telemetry(
            spark, store.location, DAY + timedelta(days=1)
        )

    readings = [
        reading(0),
        reading(59, tph=None, status=0),
        reading(1440),
        reading(None, None),
    ]
    store.write(TELEMETRY, create_df(spark, readings))
    fail_to_publish(retention.ARCHIVE_TABLE, archive)
    store.write(TELEMETRY, create_df(spark, [reading(30, tph=240.0)]), "append")
    upkeep.compact_telemetry(spark, store.location)
    archive()
    assert_same_rows(
        archive(),
        [
            ("A", timestamp_at(0), "archive", 3, 2, 180, 30, 150),
            ("A", timestamp_at(1440), "raw", 1, 1, 120, 10, 50),
            (None, None, "raw", 1, 1, 120, 10, 50),
        ],
    )
    assert_same_rows(store.read(TELEMETRY), create_df(spark, readings[2:]))


def test_add_batch_is_idempotent_and_rewrites_only_affected_partitions(
    spark, store, fail_to_publish
):
    initial_df = create_df(spark, [reading(0), reading(1440), reading(None)])
    late_df = create_df(spark, [reading(5, tph=240.0), reading(5, None)])
    upkeep.add_batch(store, initial_df, 1)
    files_before = set(upkeep.read_summary(store).inputFiles())

    fail_to_publish(upkeep.SUMMARY_TABLE, lambda: upkeep.add_batch(store, late_df, 2))
    for batch_id, batch_df in [(2, late_df), (2, late_df), (1, initial_df)]:
        upkeep.add_batch(Store(spark, store.location), batch_df, batch_id)

    summary_df = upkeep.read_summary(store)
    assert store.read(TELEMETRY).count() == 5
    assert_same_rows(
        summary_df.select("day", "equipment_id", "readings", "avg_tph", "last_batch"),
        [
            (DAY, "A", 2, 180, 2),
            (DAY, None, 1, 120, 2),
            (DAY + timedelta(days=1), "A", 1, 120, 1),
        ],
    )
    (unchanged_file,) = files_before & set(summary_df.inputFiles())
    assert "day=2024-03-10" in unchanged_file


def test_merge_recovers_from_failure_and_rewrites_only_affected_partitions(
    spark, store, fail_to_publish
):
    upkeep.merge_readings(
        store, create_df(spark, [reading(n) for n in (0, 5, 10, 1440)]), "initial"
    )
    files_before = set(upkeep.read_merged(store, "initial").inputFiles())
    resends = [
        reading(0, tph=None, load_ts=timestamp_at(99)),
        reading(5, tph=999.0),
        reading(10, tph=999.0, load_ts=timestamp_at(0)),
        reading(15, tph=1.0),
        reading(None),
    ]

    def merge_resends(merge_id):
        upkeep.merge_readings(store, create_df(spark, resends), merge_id)
        return upkeep.read_merged(store, merge_id)

    fail_to_publish(upkeep.KEYED_TABLE, lambda: merge_resends("resent"))
    merged_df = merge_resends("resent")
    assert merged_df.orderBy("reading_ts").select(
        "throughput_tph", "outcome"
    ).collect() == [
        (None, "updated"),
        (120, "kept"),
        (120, "kept"),
        (1, "inserted"),
        (120, "kept"),
    ]
    (unchanged_file,) = files_before & set(merged_df.inputFiles())
    assert "day=2024-03-10" in unchanged_file
    assert store.table(upkeep.UNKEYED_TABLE).read().count() == 1
    assert_same_rows(
        merge_resends("once more"), merged_df.withColumn("outcome", F.lit("kept"))
    )


def test_compaction_sorts_each_partition_and_preserves_all_rows(
    spark, awkward_plant, store, fail_to_publish
):
    readings_df = Store(spark, awkward_plant).read(TELEMETRY)
    for batch_df in readings_df.randomSplit([1.0, 1.0, 1.0], seed=1):
        store.write(TELEMETRY, batch_df, "append")
    files_before = store.read(TELEMETRY).inputFiles()

    fail_to_publish(
        TELEMETRY.name, lambda: upkeep.compact_telemetry(spark, store.location)
    )
    assert sorted(store.read(TELEMETRY).inputFiles()) == sorted(files_before)

    num_days = upkeep.compact_telemetry(spark, store.location).count()
    files_after = store.read(TELEMETRY).inputFiles()
    assert len(files_after) == num_days < len(files_before)
    assert_same_rows(store.read(TELEMETRY), readings_df)
    for file in files_after:
        keys = pq.ParquetFile(file).read(list(TELEMETRY.sort_order))
        sort_order = [(name, "ascending") for name in TELEMETRY.sort_order]
        assert keys == keys.sort_by(sort_order, null_placement="at_start")
