"""Test streaming queries against hand-computed results, restarting them between batches."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orelens.operators.audits import audit_readings
from orelens.operators.quality import best_per_key
from orelens.queries.kpis import daily_kpis
from orelens.sources.schemas import (
    AUDIT_LOG,
    BENCHMARKS,
    DOWNTIME,
    EQUIPMENT,
    TELEMETRY,
)
from orelens.sources.store import Store, Table
from orelens.streaming import alerts, ingest, kpis, watch
from orelens.streaming.runner import read_parquet_stream
from tests.compare import assert_same_rows
from tests.plant import (
    DAY,
    create_arrow_table,
    timestamp_at,
    generate_edge_case_tables,
    make_benchmark,
    make_downtime_event,
    create_df,
    reading,
    registered,
    write_files,
)


class StreamingFileSource:
    """A Parquet streaming source backed by a directory that tests write batches to."""

    def __init__(self, spark, folder: Path, spec=TELEMETRY):
        folder.mkdir()
        self.folder, self._spec = folder, spec
        self.stream = read_parquet_stream(spark, str(folder), spec)

    def land(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            create_arrow_table(self._spec, rows), self.folder / f"{file_index}.parquet"
        )

    def play(self, start_query, *batches):
        for rows in batches:
            self.land(rows)
            start_query(self.stream).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingFileSource(spark, tmp_path / "readings")


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a runner that fails a job after a table write, so Spark replays the batch."""
    original_write = Table.write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("the cluster went away")

    def run_with_failure(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="away"
        ):
            patch.setattr(Table, "write", write_then_fail)
            job(*args)

    return run_with_failure


def test_ingests_each_file_exactly_once(spark, tmp_path, store, crash_after_write):
    csv_text = "equipment_id,timestamp,throughput_tph\nA,2024-03-09T00:00:00,120\n"
    inbox = write_files(
        tmp_path / "inbox", {"1/telemetry.csv": csv_text, "1/notes.csv": csv_text}
    )
    watch.watch_inbox(spark, inbox, store.location)
    write_files(
        tmp_path / "inbox", {"2/telemetry.csv": csv_text, "3/telemetry.csv": ""}
    )
    crash_after_write(watch.watch_inbox, spark, inbox, store.location)
    write_files(
        tmp_path / "inbox", {"4/telemetry.csv": 'power_kw,gateway\r\n600,"gw\n1"\r\n'}
    )
    watch.watch_inbox(spark, inbox, store.location)
    expected = [(DAY, "A", 2, 2, 20, None), (None, None, 1, 1, None, 50)]
    assert_same_rows(ingest.ingest_report(store), expected)


def test_audit_logs_findings_incrementally_without_duplicates(
    feed, store, crash_after_write
):
    start_query = partial(ingest.start_audit, store=store)
    feed.play(start_query, [reading(0), reading(5, tph=-1.0), reading(None, None)])
    assert store.read(AUDIT_LOG).count() == 1
    crash_after_write(feed.play, start_query, [reading(0), reading(None, None)])
    feed.play(start_query, [reading(0), reading(5, tph=-2.0)])
    assert_same_rows(
        store.read(AUDIT_LOG).select("record_key", "check_name"),
        [
            ("2024-03-09 00:00:00|A", "duplicate_key"),
            ("2024-03-09 00:05:00|A", "duplicate_key"),
            ("2024-03-09 00:05:00|A", "out_of_range"),
            ("null|null", "duplicate_key"),
        ],
    )


def test_late_reading_updates_daily_kpis(spark, feed, store, crash_after_write):
    benchmarks_df = create_df(spark, [make_benchmark()], BENCHMARKS)
    start_query = partial(kpis.start_daily_kpis, benchmarks=benchmarks_df, store=store)
    feed.play(start_query, [reading(0), reading(14400)])
    crash_after_write(feed.play, start_query, [reading(5, tph=0.0, status=0)])
    feed.play(start_query, [])
    assert_same_rows(
        kpis.read_daily_kpis(store),
        [
            (DAY, "A", 50, 10, 100, 10, 60, False, True),
            (DAY + timedelta(days=10), "A", 100, 10, 50, 5, 120, True, True),
        ],
    )


def test_rolling_energy_orders_late_readings_by_event_time(feed, store):
    feed.play(
        partial(kpis.start_rolling_energy, store=store),
        [*(reading(10 * n) for n in range(1, 13)), reading(0, "B"), reading(5, "B")],
        [reading(0, kw=5000.0), reading(55, kw=2040.0), reading(9, "B", tph=None)],
    )
    expected = [
        (DAY, "A", timestamp_at(120), 12, 6),
        (DAY, "B", timestamp_at(9), 3, None),
    ]
    assert_same_rows(kpis.read_rolling_energy(store), expected)


def test_rolling_energy_sorts_only_last_hours_of_each_day(feed, store, monkeypatch):
    row_counts = []
    original_rolling_state = kpis._rolling_state

    def rolling_state_spy(df):
        row_counts.append(df.count())
        return original_rolling_state(df)

    monkeypatch.setattr(kpis, "_rolling_state", rolling_state_spy)
    dense_rows = [reading(5 * n, kw=2040.0 if n == 563 else 600.0) for n in range(575)]
    sparse_rows = [
        reading(100 * n, "B", kw=2040.0 if n < 2 else 600.0) for n in range(13)
    ]
    feed.play(partial(kpis.start_rolling_energy, store=store), dense_rows + sparse_rows)
    assert_same_rows(
        kpis.read_rolling_energy(store).drop("day"),
        [
            ("A", timestamp_at(1435), 12, 5),
            ("A", timestamp_at(2870), 12, 6),
            ("B", timestamp_at(1200), 12, 6),
        ],
    )
    assert max(row_counts) < 150


def test_sliding_energy_deduplicates_readings(feed, store, crash_after_write):
    start_query = partial(kpis.start_sliding_energy, store=store)
    feed.play(
        start_query, [reading(0, tph=0.0), reading(0, tph=0.0), reading(0, area=None)]
    )
    crash_after_write(
        feed.play, start_query, [reading(0, tph=-0.0, status=0), reading(15)]
    )
    feed.play(start_query, [reading(15)])
    shared_windows = [
        ("Crushing", timestamp_at(minute), 2, 60, 600, 10) for minute in (-30, -15, 0)
    ]
    edge_windows = [
        ("Crushing", timestamp_at(-45), 1, 0, 600, None),
        ("Crushing", timestamp_at(15), 1, 120, 600, 5),
    ]
    assert_same_rows(kpis.read_sliding_energy(store), shared_windows + edge_windows)


def test_older_reading_does_not_overwrite_equipment_state(spark, feed, store):
    feed.play(
        partial(kpis.start_equipment_state, store=store),
        [reading(60), reading(45, "B"), reading(44, "C"), reading(999, "unlisted")],
        [
            reading(0, tph=1.0, load_ts=timestamp_at(999)),
            reading(45, "B", tph=2.0, load_ts=timestamp_at(999)),
        ],
    )
    state_df = kpis.read_equipment_state(
        store, create_df(spark, [*map(registered, "AABCD")], EQUIPMENT)
    )
    assert_same_rows(
        state_df.select("equipment_id", "throughput_tph", "is_silent"),
        [("A", 120, False), ("B", 2, False), ("C", 120, True), ("D", None, True)],
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "1b"])
def test_equipment_state_sorts_only_readings_at_latest_timestamp(
    feed, store, configure, monkeypatch, capsys, broadcast_threshold
):
    row_counts = []

    def best_per_key_spy(df, *args):
        row_counts.append(df.count())
        return best_per_key(df, *args)

    monkeypatch.setattr(kpis, "best_per_key", best_per_key_spy, raising=False)
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    tied_rows = [reading(500, tph=tph) for tph in (None, 1.0, 2.0, float("inf"))]
    feed.land(
        [
            *map(reading, range(500)),
            *tied_rows,
            reading(500, status=None),
            reading(0, "B"),
        ]
    )
    query = kpis.start_equipment_state(feed.stream, store)
    query.awaitTermination()
    query.explain()
    assert "Sort" not in capsys.readouterr().out
    assert max(row_counts) == 6
    state_df = store.table(kpis.EQUIPMENT_STATE_TABLE).read().drop("load_ts")
    assert_same_rows(
        state_df,
        [("A", timestamp_at(500), 1, 2, 600), ("B", timestamp_at(0), 1, 120, 600)],
    )


def test_equipment_state_persists_after_crash_and_empty_batch(
    feed, store, crash_after_write
):
    start_query = partial(kpis.start_equipment_state, store=store)
    feed.play(start_query, [reading(0), reading(5, "B")])
    crash_after_write(feed.play, start_query, [reading(10), reading(0, "B")])
    feed.play(start_query, [])
    state_df = store.table(kpis.EQUIPMENT_STATE_TABLE).read()
    assert_same_rows(
        state_df.select("equipment_id", "last_ts"),
        [("A", timestamp_at(10)), ("B", timestamp_at(5))],
    )


def test_late_reading_merges_stop_sessions_across_midnight(
    feed, store, crash_after_write
):
    start_query = partial(alerts.start_stop_sessions, store=store)
    feed.play(
        start_query, [reading(minute, status=0) for minute in (1420, 1450, 1465.01)]
    )
    assert alerts.read_stop_sessions(store).count() == 3
    crash_after_write(feed.play, start_query, [reading(1435, status=0), reading(1440)])
    feed.play(start_query, [reading(1435, status=0)])
    expected = [
        ("A", timestamp_at(1420), timestamp_at(1450), 4),
        ("A", timestamp_at(1465.01), timestamp_at(1465.01), 1),
    ]
    assert_same_rows(alerts.read_stop_sessions(store), expected)


def test_zscore_alert_requires_three_anomalies_in_an_hour(spark, feed, store):
    history = [
        reading(0, temperature_c=degrees) for degrees in [39.0, 41.0] * 15 + [40.0]
    ]
    history.append(reading(0, temperature_c=119.0, load_ts=timestamp_at(9000)))
    alerts.store_baselines(
        create_df(spark, history), store, arrived_before=timestamp_at(100)
    )
    start_query = partial(alerts.start_zscore_alerts, store=store)
    feed.play(
        start_query,
        [reading(120, temperature_c=44.0), reading(179, temperature_c=30.0)],
    )
    assert alerts.read_zscore_alerts(store).isEmpty()
    feed.play(
        start_query,
        [reading(n, temperature_c=44.0, pressure_kpa=9.0) for n in (130, 180)],
    )
    assert_same_rows(
        alerts.read_zscore_alerts(store),
        [("A", "temperature_c", timestamp_at(120), 3, 10)],
    )


def test_batch_does_not_read_stored_files_for_distant_dates(
    spark, tmp_path, feed, store
):
    event_source = StreamingFileSource(spark, tmp_path / "events", DOWNTIME)

    def run_batch(minute):
        feed.land([reading(minute), reading(minute)])
        event_source.land([make_downtime_event(minute, minute + 5)])
        ingest.start_audit(feed.stream, store).awaitTermination()
        kpis.start_sliding_energy(feed.stream, store).awaitTermination()
        alerts.start_downtime_conflicts(
            feed.stream, event_source.stream, store
        ).awaitTermination()

    run_batch(600)
    # Corrupt all stored files, including the audit log, so the next batch fails if it reads any.
    original_contents = {
        file: file.read_bytes() for file in Path(store.location).rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    run_batch(600 + 7 * 1440)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert sorted(row.dq_id for row in store.read(AUDIT_LOG).collect()) == [1, 2]
    assert [row.readings for row in kpis.read_sliding_energy(store).collect()] == [
        1
    ] * 8
    assert [
        row.running_times for row in alerts.read_downtime_conflicts(store).collect()
    ] == [1, 1]


def test_downtime_conflicts_count_distinct_timestamps_regardless_of_arrival_order(
    spark, tmp_path, feed, store, crash_after_write
):
    event_source = StreamingFileSource(spark, tmp_path / "events", DOWNTIME)
    start_query = partial(
        alerts.start_downtime_conflicts, events=event_source.stream, store=store
    )
    feed.play(start_query, [reading(1430), reading(1450)])
    event_source.land([make_downtime_event(1430, 1450)])
    crash_after_write(feed.play, start_query, [reading(1430), reading(1435)])
    event_source.land([make_downtime_event(1430, 1450)])
    feed.play(start_query, [reading(1445)])
    expected = [
        (
            "A",
            timestamp_at(1430),
            timestamp_at(1450),
            3,
            timestamp_at(1430),
            timestamp_at(1445),
        )
    ]
    assert_same_rows(alerts.read_downtime_conflicts(store), expected)


def test_streaming_tables_match_batch_results(
    spark, awkward_plant, tmp_path, feed, store
):
    tables = generate_edge_case_tables(seed=1)
    batch_store = Store(spark, awkward_plant)
    event_source = StreamingFileSource(spark, tmp_path / "events", DOWNTIME)
    long_event = make_downtime_event(-1e7, 4e9, "D")
    store.write(BENCHMARKS, batch_store.read(BENCHMARKS))
    for batch_index in range(3):
        feed.land(tables[TELEMETRY][batch_index::3])
        event_source.land([*tables[DOWNTIME][batch_index::3], long_event])
        watch.watch_readings(
            spark, str(feed.folder), store.location, str(event_source.folder)
        )

    assert_same_rows(kpis.read_daily_kpis(store), daily_kpis(spark, awkward_plant))
    audit_df = store.read(AUDIT_LOG).drop("dq_id", "created_ts")
    assert_same_rows(audit_df, audit_readings(batch_store.read(TELEMETRY)).distinct())

    running_keys = {
        (r["equipment_id"], r["reading_ts"])
        for r in tables[TELEMETRY]
        if r["status"] == 1
    }
    downtime_intervals = {
        (e["equipment_id"], e["start_ts"], e["end_ts"])
        for e in [*tables[DOWNTIME], long_event]
    }
    timestamps_by_interval = {
        (machine, start, end): [
            t for m, t in running_keys if m == machine and t and start <= t < end
        ]
        for machine, start, end in downtime_intervals
        if None not in (machine, start, end)
    }
    expected = [
        (*key, len(ts), min(ts), max(ts))
        for key, ts in timestamps_by_interval.items()
        if ts
    ]
    assert_same_rows(alerts.read_downtime_conflicts(store), expected)
