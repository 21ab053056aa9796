"""Retention job that rolls up old raw readings into an hourly archive to limit storage size.

The archive stores counts and sums, so totals are preserved and late-arriving readings can be added
to their hours. Expired day partitions are first removed from the raw table atomically, then
aggregated from the folders that are no longer referenced. If a run fails between these steps, the
next run completes it, regardless of any loads or compactions in between. Delete
``Table.unused_folders()`` only after a run has completed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.functions.clock import DateLike, day_of, start_of_day, minutes_interval
from orelens.functions.measures import is_running, per_reading
from orelens.functions.numbers import finite
from orelens.sources.schemas import TELEMETRY
from orelens.sources.store import Batch, Store, Table
from orelens.sources.updates import merge_into, read_days_or_empty

ARCHIVE_TABLE = "telemetry_hourly"

_BATCH_SOURCE = "retention"
_HOURLY_KEY = ("day", "equipment_id", "hour_ts")


def archive_telemetry(
    spark: SparkSession, location: str, cutoff: DateLike
) -> DataFrame:
    """Archive readings before the ``cutoff`` day and return the full hourly history.

    Readings with a null timestamp stay in the raw table. Partitions on or after the cutoff are
    neither read nor written during archiving.
    """
    store = Store(spark, location)
    cutoff_date = date.fromisoformat(str(cutoff))
    raw_table = store.adopt(TELEMETRY)
    _archive_removed_days(raw_table, store)
    if expired_days := [
        day for day in raw_table.days() if day < cutoff_date.isoformat()
    ]:
        raw_table.remove_days(
            expired_days, Batch(_BATCH_SOURCE, raw_table.version.number + 1)
        )
        _archive_removed_days(raw_table, store)
    return hourly_history(spark, location)


def hourly_history(spark: SparkSession, location: str) -> DataFrame:
    """Return hourly aggregates per machine from both the raw and archive tiers.

    Late-arriving readings for an archived hour appear as a separate raw-tier row until the next
    retention run merges them into the archive.
    """
    store = Store(spark, location)
    raw_df = _hourly_sums(store.read(TELEMETRY))
    archived_df = read_days_or_empty(store.table(ARCHIVE_TABLE), None, raw_df.schema)
    combined_df = raw_df.withColumn("tier", F.lit("raw")).unionByName(
        archived_df.withColumn("tier", F.lit("archive"))
    )
    return combined_df.select(
        "equipment_id",
        "hour_ts",
        "tier",
        "readings",
        "running_readings",
        F.try_divide("tph_sum", "tph_values").alias("avg_tph"),
        per_reading("tph_sum").alias("total_tons"),
        per_reading("kw_sum").alias("total_kwh"),
    )


def _archive_removed_days(raw_table: Table, store: Store) -> None:
    """Merge the rows removed by the latest retention run into the archive, if not yet merged."""
    archive_table = store.table(ARCHIVE_TABLE)
    version = raw_table.version.batches.get(_BATCH_SOURCE)
    if version is not None and not archive_table.has(
        batch := Batch(_BATCH_SOURCE, version)
    ):
        hourly_df = _hourly_sums(raw_table.read_removed(version))
        merge_into(
            archive_table,
            hourly_df,
            _merge_hourly_sums,
            batch,
            sort_by=["equipment_id", "hour_ts"],
        )


def _hourly_sums(readings: DataFrame) -> DataFrame:
    day = day_of("reading_ts")
    hour = start_of_day(day) + minutes_interval(60) * F.hour("reading_ts")
    return readings.groupBy(
        day.alias("day"), "equipment_id", hour.alias("hour_ts")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(is_running()).alias("running_readings"),
        F.count(finite("throughput_tph")).alias("tph_values"),
        F.sum(finite("throughput_tph")).alias("tph_sum"),
        F.sum(finite("power_kw")).alias("kw_sum"),
    )


def _merge_hourly_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in new.drop(*_HOURLY_KEY).columns)
    return new.unionByName(stored).groupBy(*_HOURLY_KEY).agg(*sum_exprs)
