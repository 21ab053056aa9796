"""CLI entry points for running the streaming jobs on watched folders."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orelens.functions.clock import TimestampLike
from orelens.sources.schemas import BENCHMARKS, DOWNTIME, EQUIPMENT, TELEMETRY
from orelens.sources.store import Store, TableMissingError
from orelens.streaming import alerts, ingest, kpis
from orelens.streaming.runner import read_parquet_stream


def watch_inbox(
    spark: SparkSession, inbox: str, location: str, every: str | None = None
) -> None:
    """Ingest new telemetry CSV files once, or at the interval ``every`` (such as "1 hour")."""
    _await_all([ingest.start_csv_ingest(inbox, Store(spark, location), every)])


def watch_readings(
    spark: SparkSession,
    readings: str,
    location: str,
    events: str | None = None,
    every: str | None = None,
) -> None:
    """Update all live tables from Parquet files that arrive in the ``readings`` folder.

    Conflict detection also requires a folder of downtime ``events``. Z-score alerts require a
    previous run of ``learn_baselines``.
    """
    store = Store(spark, location)
    readings_df = read_parquet_stream(spark, readings, TELEMETRY)
    queries = [
        ingest.start_audit(readings_df, store, every),
        kpis.start_daily_kpis(
            readings_df, store.read_or_empty(BENCHMARKS), store, every
        ),
        kpis.start_rolling_energy(readings_df, store, every),
        kpis.start_sliding_energy(readings_df, store, every),
        kpis.start_equipment_state(readings_df, store, every),
        alerts.start_stop_sessions(readings_df, store, every),
    ]
    if events is not None:
        events_df = read_parquet_stream(spark, events, DOWNTIME)
        queries.append(
            alerts.start_downtime_conflicts(readings_df, events_df, store, every)
        )
    if store.table(alerts.BASELINES_TABLE).exists():
        queries.append(alerts.start_zscore_alerts(readings_df, store, every))
    _await_all(queries)


def learn_baselines(
    spark: SparkSession, location: str, arrived_before: TimestampLike
) -> None:
    """Compute and store the live alert baselines from readings loaded before ``arrived_before``."""
    store = Store(spark, location)
    alerts.store_baselines(store.read(TELEMETRY), store, arrived_before)


def show_live(spark: SparkSession, location: str, view: str) -> DataFrame:
    """Read a live table: kpis, rolling, sliding, machines, stops, conflicts or alerts."""
    store = Store(spark, location)
    readers = {
        "kpis": kpis.read_daily_kpis,
        "rolling": kpis.read_rolling_energy,
        "sliding": kpis.read_sliding_energy,
        "machines": partial(
            kpis.read_equipment_state, equipment=store.read_or_empty(EQUIPMENT)
        ),
        "stops": alerts.read_stop_sessions,
        "conflicts": alerts.read_downtime_conflicts,
        "alerts": alerts.read_zscore_alerts,
    }
    if view not in readers:
        raise TableMissingError(
            f"there is no live table {view}; choose from {', '.join(readers)}"
        )
    return readers[view](store)


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active = list(queries)
    try:
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in active:
            query.stop()
