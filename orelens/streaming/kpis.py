"""Streaming KPI jobs for the dashboard. Each job has a ``start_`` and a ``read_`` function."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orelens.functions.clock import day_of, minutes_interval
from orelens.functions.measures import (
    MACHINE_KEY,
    MACHINE_DAY_KEY,
    RATE_SENSORS,
    READING_KEY,
    has_key,
    is_valid,
    specific_energy,
)
from orelens.functions.numbers import finite, null_to_false
from orelens.operators.kpis import compare_with_targets, machine_days
from orelens.operators.quality import best_per_key
from orelens.operators.series import DASHBOARD_MIN_VALUES, ROLLING_ROWS
from orelens.operators.skew import KeyBloomFilter, Lookup
from orelens.scratch import materialize
from orelens.sources.store import Batch, Store
from orelens.sources.updates import merge_into, not_yet_stored, upsert_into
from orelens.streaming.runner import start_stream

DAILY_KPIS_TABLE = "live_daily_kpis"
ROLLING_ENERGY_TABLE = "live_rolling_energy"
SLIDING_ENERGY_TABLE = "live_sliding_energy"
SEEN_RATES_TABLE = "seen_rates"
EQUIPMENT_STATE_TABLE = "live_equipment_state"

# A checkpoint named after the table may contain a state store, which this stream cannot resume.
_LATEST_READINGS_STREAM = "newest_readings"


def start_daily_kpis(
    readings: DataFrame, benchmarks: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily KPI table. Late readings update the day of their event time."""

    def process_batch(machine_days: DataFrame, batch: Batch) -> None:
        daily_kpis = compare_with_targets(materialize(machine_days), benchmarks)
        upsert_into(store.table(DAILY_KPIS_TABLE), daily_kpis, MACHINE_DAY_KEY, batch)

    return start_stream(
        machine_days(readings), store, DAILY_KPIS_TABLE, process_batch, every
    )


def read_daily_kpis(store: Store) -> DataFrame:
    return store.table(DAILY_KPIS_TABLE).read()


def start_rolling_energy(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the rolling energy per ton over the latest 12 readings of each machine-day.

    The readings are stored with the metric, so late readings can still be merged into the window.
    """

    def merge_state(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return _rolling_state(
            updates.unionByName(existing).select(
                *MACHINE_DAY_KEY, F.inline("last_rows")
            )
        )

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        table = store.table(ROLLING_ENERGY_TABLE)
        merge_into(
            table, _rolling_state(_filter_latest_hours(rows)), merge_state, batch
        )

    rates = readings.filter(has_key()).select(
        day_of("reading_ts").alias("day"),
        *READING_KEY,
        *(finite(r).alias(r) for r in RATE_SENSORS),
    )
    return start_stream(rates, store, ROLLING_ENERGY_TABLE, process_batch, every)


def read_rolling_energy(store: Store) -> DataFrame:
    return store.table(ROLLING_ENERGY_TABLE).read().drop("last_rows")


def start_sliding_energy(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain per-area sums of deduplicated readings in 1-hour windows sliding by 15 minutes."""

    def sum_by_window(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("readings", *RATE_SENSORS))
        day = day_of("period_start").alias("day")
        return df.groupBy("area", "period_start", day).agg(*sums)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        rates_table = store.table(SEEN_RATES_TABLE)
        staged_rates = not_yet_stored(rates_table, batch_df)
        window = F.window("reading_ts", "1 hour", "15 minutes")
        windowed = staged_rates.rows.withColumns(
            {"period_start": window.start, "readings": F.lit(1)}
        )
        table = store.table(SLIDING_ENERGY_TABLE)
        merge_into(
            table,
            sum_by_window(windowed),
            lambda old, new: sum_by_window(new.unionByName(old)),
            batch,
        )
        # Commit the readings last, so a retried batch still treats them as new.
        rates_table.append_draft(staged_rates, batch)

    valid_df = readings.filter(
        has_key() & F.col("area").isNotNull() & is_valid(*RATE_SENSORS)
    )
    # This column order clusters the files by area, so windows are pre-aggregated before the shuffle.
    valid_df = valid_df.select(
        day_of("reading_ts").alias("day"), "area", *READING_KEY, *RATE_SENSORS
    )
    return start_stream(valid_df, store, SLIDING_ENERGY_TABLE, process_batch, every)


def read_sliding_energy(store: Store) -> DataFrame:
    """Return mean throughput, mean power and energy per ton for each window, including open ones."""
    sums = store.table(SLIDING_ENERGY_TABLE).read()
    return sums.select(
        "area",
        "period_start",
        "readings",
        F.try_divide("throughput_tph", "readings").alias("avg_tph"),
        F.try_divide("power_kw", "readings").alias("avg_kw"),
        specific_energy("power_kw", "throughput_tph").alias("specific_energy_kwhpt"),
    )


def start_equipment_state(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest reading per machine. Older readings that arrive late never replace it."""

    def get_latest(rows: DataFrame) -> DataFrame:
        return best_per_key(
            rows, MACHINE_KEY, ["last_ts", "load_ts", "status", *RATE_SENSORS]
        )

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        # Ranking full rows requires a sort, so filter to each machine's latest timestamp first.
        latest_times = rows.groupBy(*MACHINE_KEY).agg(F.max("last_ts").alias("last_ts"))
        candidates = Lookup(latest_times, latest_times.columns).join_onto_few(rows)
        table = store.table(EQUIPMENT_STATE_TABLE)
        merge_into(
            table,
            get_latest(candidates),
            lambda old, new: get_latest(new.unionByName(old)),
            batch,
        )

    states = readings.filter(has_key()).select(
        *MACHINE_KEY,
        F.col("reading_ts").alias("last_ts"),
        "load_ts",
        "status",
        *(finite(rate).alias(rate) for rate in RATE_SENSORS),
    )
    return start_stream(states, store, _LATEST_READINGS_STREAM, process_batch, every)


def read_equipment_state(
    store: Store, equipment: DataFrame, silent_after_min: float = 15
) -> DataFrame:
    """Return each registered machine's latest reading and whether it lags the fleet's latest."""
    machines = equipment.select(*MACHINE_KEY).dropna().distinct()
    states = machines.join(
        store.table(EQUIPMENT_STATE_TABLE).read(), "equipment_id", "left"
    )
    fleet_latest_ts = states.agg(F.max("last_ts")).scalar()
    is_recent = F.col("last_ts") >= fleet_latest_ts - minutes_interval(silent_after_min)
    return states.drop("load_ts").withColumn("is_silent", ~null_to_false(is_recent))


def _filter_latest_hours(rows: DataFrame) -> DataFrame:
    """Filter to the hours that contain the latest 12 readings of each machine-day.

    Hourly counts identify these hours, which avoids sorting or shuffling the rest of the day.
    Bloom filter false positives may let a few other readings through.
    """
    keys = (*MACHINE_DAY_KEY, "hour")
    newest_first = Window.partitionBy(*MACHINE_DAY_KEY).orderBy(F.desc("hour"))
    later_count = F.sum("count").over(newest_first) - F.col("count")
    with_hour = rows.withColumn("hour", F.hour("reading_ts"))
    hourly_counts = with_hour.groupBy(*keys).count().withColumn("later", later_count)
    latest_hours = materialize(
        hourly_counts.filter(F.col("later") < ROLLING_ROWS).select(*keys)
    )
    _, candidates = KeyBloomFilter(latest_hours, keys).split(with_hour)
    return candidates.drop("hour")


def _rolling_state(rows: DataFrame) -> DataFrame:
    """Build one state row per machine-day. Each task shuffles only its top 12 rows per group."""
    reading_columns = ("reading_ts", *RATE_SENSORS)
    newest_first = Window.partitionBy(*MACHINE_DAY_KEY).orderBy(
        *map(F.desc, reading_columns)
    )
    has_enough_values = F.least(*map(F.count, RATE_SENSORS)) >= DASHBOARD_MIN_VALUES
    energy_per_ton = specific_energy(F.sum("power_kw"), F.sum("throughput_tph"))
    return (
        rows.withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") <= ROLLING_ROWS)
        .groupBy(*MACHINE_DAY_KEY)
        .agg(
            F.max("reading_ts").alias("last_ts"),
            F.count("*").alias("samples"),
            F.when(has_enough_values, energy_per_ton).alias("roll_kwhpt"),
            F.collect_list(F.struct(*reading_columns)).alias("last_rows"),
        )
    )
