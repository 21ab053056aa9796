"""Streaming alert jobs. Each job has a ``start_`` and a ``read_`` function."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orelens.functions.clock import (
    TimestampLike,
    day_of,
    minutes_interval,
    timestamp_literal,
    period_start,
)
from orelens.functions.measures import (
    CONDITION_SENSORS,
    MACHINE_KEY,
    MACHINE_DAY_KEY,
    READING_KEY,
    has_key,
    is_running,
)
from orelens.functions.numbers import null_to_false
from orelens.operators.anomalies import (
    score_against_baselines,
    compute_sensor_baselines,
)
from orelens.operators.outages import (
    EVENT_KEY,
    is_valid_interval,
    running_during_downtime,
)
from orelens.operators.skew import Lookup, join_lookup
from orelens.plans.concurrently import run_concurrently
from orelens.sources.store import Batch, Store, Table
from orelens.sources.updates import (
    collect_distinct_days,
    merge_into,
    not_yet_stored,
    read_days_or_empty,
)
from orelens.streaming.runner import start_stream

STOPS_TABLE = "live_stops"
CONFLICTS_TABLE = "live_downtime_conflicts"
SEEN_EVENTS_TABLE = "seen_events"
SEEN_RUNNING_TABLE = "seen_running_times"
BASELINES_TABLE = "sensor_baselines"
ANOMALY_HOURS_TABLE = "live_anomaly_hours"

STOP_GAP_MIN = 15


def start_stop_sessions(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Sessionize readings with a stopped status, allowing gaps of up to 15 minutes within a stop.

    Spark's session windows need a watermark to emit results, which would drop late rows that extend
    or merge sessions. Instead, sessions are merged per day on write and across days on read.
    """

    def merge_sessions(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return _merge_stop_intervals(
            updates.unionByName(existing), "day", "equipment_id"
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A 15-minute bucket never spans two sessions, so reduce to at most 96 rows per machine-day.
        buckets = batch_df.groupBy(
            "equipment_id", period_start("reading_ts", STOP_GAP_MIN)
        ).agg(
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
            F.count("*").alias("readings"),
        )
        intervals = buckets.select(
            day_of("first_ts").alias("day"),
            "equipment_id",
            "first_ts",
            "last_ts",
            "readings",
        )
        merge_into(store.table(STOPS_TABLE), intervals, merge_sessions, batch)

    stopped = readings.filter(has_key() & (F.col("status") == 0)).select(*READING_KEY)
    return start_stream(stopped, store, STOPS_TABLE, process_batch, every)


def read_stop_sessions(store: Store) -> DataFrame:
    """Return one row per stop session, including sessions that are still open."""
    return _merge_stop_intervals(store.table(STOPS_TABLE).read(), "equipment_id")


def start_downtime_conflicts(
    readings: DataFrame, events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Flag downtime events during which the machine reports running, regardless of arrival order.

    A stream-stream join would pair every reading of a machine with every one of its events.
    Instead, both sides are stored by day and each batch is joined incrementally: new readings with
    all events, and existing readings with new events. Only the relevant day partitions are read.
    """
    run_parallel = partial(run_concurrently, store.spark)

    def merge_conflicts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            updates.unionByName(existing)
            .groupBy(*EVENT_KEY, "day")
            .agg(
                F.sum("running_times").alias("running_times"),
                F.min("first_running_ts").alias("first_running_ts"),
                F.max("last_running_ts").alias("last_running_ts"),
            )
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        times_table = store.table(SEEN_RUNNING_TABLE)
        events_table = store.table(SEEN_EVENTS_TABLE)
        batch_times = batch_df.select(
            day_of("reading_ts").alias("day"), *READING_KEY
        ).dropna()
        batch_events = (
            batch_df.select(*EVENT_KEY)
            .dropna()
            .withColumn("day", _event_partition_day())
        )
        staged_writes = run_parallel(
            [
                partial(not_yet_stored, times_table, batch_times),
                partial(not_yet_stored, events_table, batch_events),
            ]
        )
        new_times, new_events = (staged.rows for staged in staged_writes)

        def join_new_times() -> DataFrame:
            return running_during_downtime(
                new_times, _find_overlapping_events(events_table, new_events, new_times)
            )

        def join_existing_times() -> DataFrame:
            return running_during_downtime(
                _read_times_for_events(times_table, new_events), new_events
            )

        results = run_parallel(
            [join_new_times, join_existing_times]
            if times_table.exists()
            else [join_new_times]
        )
        conflicts = reduce(DataFrame.union, results).withColumn(
            "day", day_of("start_ts")
        )
        merge_into(store.table(CONFLICTS_TABLE), conflicts, merge_conflicts, batch)
        # Commit both sides last, so a retried batch still treats these rows as new.
        for table, staged in zip(
            (times_table, events_table), staged_writes, strict=True
        ):
            table.append_draft(staged, batch)

    running = readings.filter(has_key() & is_running()).select(*READING_KEY)
    intervals = events.filter(is_valid_interval()).select(*EVENT_KEY)
    combined = running.unionByName(intervals, allowMissingColumns=True)
    return start_stream(combined, store, CONFLICTS_TABLE, process_batch, every)


def read_downtime_conflicts(store: Store) -> DataFrame:
    return store.table(CONFLICTS_TABLE).read().drop("day")


def store_baselines(
    history: DataFrame,
    store: Store,
    arrived_before: TimestampLike,
    min_values: int = 30,
) -> None:
    """Write each machine's temperature and pressure baselines for ``start_zscore_alerts``."""
    baseline_readings = history.filter(
        F.col("load_ts") < timestamp_literal(arrived_before)
    )
    store.table(BASELINES_TABLE).write(
        compute_sensor_baselines(baseline_readings, CONDITION_SENSORS, min_values)
    )


def start_zscore_alerts(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Score incoming readings against the stored baselines and count anomalies per hour."""

    def aggregate_hourly(anomalies: DataFrame) -> DataFrame:
        return anomalies.groupBy("equipment_id", "sensor", "hour_ts", "day").agg(
            F.sum("anomalies").alias("anomalies"), F.max("max_z").alias("max_z")
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        scored = score_against_baselines(
            batch_df, store.table(BASELINES_TABLE).read(), CONDITION_SENSORS
        )
        anomalies = scored.withColumns(
            {
                "hour_ts": period_start("reading_ts", 60),
                "day": day_of("reading_ts"),
                "anomalies": F.lit(1),
                "max_z": F.abs("z_score"),
            }
        )
        table = store.table(ANOMALY_HOURS_TABLE)
        merge_into(
            table,
            aggregate_hourly(anomalies),
            lambda old, new: aggregate_hourly(new.unionByName(old)),
            batch,
        )

    running = readings.filter(is_running()).select(
        *READING_KEY, "status", *CONDITION_SENSORS
    )
    return start_stream(running, store, ANOMALY_HOURS_TABLE, process_batch, every)


def read_zscore_alerts(store: Store, min_anomalies: int = 3) -> DataFrame:
    """Return the hours in which a sensor had at least ``min_anomalies`` anomalies."""
    hourly_counts = store.table(ANOMALY_HOURS_TABLE).read()
    return hourly_counts.filter(F.col("anomalies") >= min_anomalies).drop("day")


def _merge_stop_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_ts")
    prev_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = null_to_false(
        F.col("first_ts") <= prev_max_end + minutes_interval(STOP_GAP_MIN)
    )
    return (
        intervals.withColumn("opens_at", F.when(~is_same_session, F.col("first_ts")))
        .withColumn("stop_start", F.max("opens_at").over(window))
        .groupBy(*keys, F.col("stop_start").alias("first_ts"))
        .agg(F.max("last_ts").alias("last_ts"), F.sum("readings").alias("readings"))
    )


def _event_partition_day() -> Column:
    """Return an event's partition value: its start day, or null if it lasts over 24 hours."""
    return F.when(
        F.col("end_ts") <= F.col("start_ts") + minutes_interval(24 * 60),
        day_of("start_ts"),
    )


def _find_overlapping_events(
    events_table: Table, new_events: DataFrame, times: DataFrame
) -> DataFrame:
    """Return the stored and new events that overlap their machine's time range in ``times``."""
    days = collect_distinct_days(
        times.select(F.explode(F.array("day", F.date_sub("day", 1))).alias("day"))
    )
    events = read_days_or_empty(
        events_table, [*days, None], new_events.schema
    ).unionByName(new_events)
    time_ranges = times.groupBy(*MACHINE_KEY).agg(
        F.min("reading_ts").alias("earliest"), F.max("reading_ts").alias("latest")
    )
    overlapping = join_lookup(events, time_ranges, MACHINE_KEY).filter(
        "start_ts <= latest AND end_ts > earliest"
    )
    return overlapping.select(*EVENT_KEY)


def _read_times_for_events(times_table: Table, events: DataFrame) -> DataFrame:
    """Read the stored running timestamps for the machine-days that the events overlap.

    Only existing partitions are considered, which bounds the cost of an event with a mistyped year.
    """
    date_ranges = events.selectExpr(
        *MACHINE_KEY, "date(start_ts) AS first", "date(end_ts) AS last"
    )
    stored_days = F.lit(times_table.days()).cast("array<date>")
    event_days = F.filter(
        stored_days, lambda day: day.between(F.col("first"), F.col("last"))
    )
    machine_days = date_ranges.distinct().select(
        F.explode(event_days).alias("day"), *MACHINE_KEY
    )
    lookup = Lookup(machine_days.distinct(), MACHINE_DAY_KEY)
    return lookup.join_onto(
        times_table.read(collect_distinct_days(lookup.entries)), "semi"
    )
