"""Incremental telemetry maintenance: batch appends, upserts of resent readings and compaction.

All jobs are idempotent and can be safely rerun after a failure.
"""

from functools import partial
from hashlib import blake2s

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.functions.clock import day_of
from orelens.functions.measures import (
    READING_KEY,
    has_key,
    per_reading,
    specific_energy,
)
from orelens.functions.numbers import finite
from orelens.operators.quality import TIE_BREAKERS, best_per_key
from orelens.operators.selection import replace_nan_with_null
from orelens.operators.skew import KeyBloomFilter, merge_and_repartition_by_range
from orelens.scratch import materialize
from orelens.sources.schemas import RESENDS, TELEMETRY
from orelens.sources.store import Batch, Store, with_day
from orelens.sources.updates import merge_into

SUMMARY_TABLE = "daily_summary"
KEYED_TABLE = "telemetry_keyed"
UNKEYED_TABLE = "telemetry_unkeyed"

_SUM_COLUMNS = ("readings", "tph_values", "tph_sum", "kw_sum")


def add_batch(store: Store, readings: DataFrame, batch_id: int) -> None:
    """Append a batch of readings and update the daily summary for the affected days.

    The summary stores sums and counts, so late-arriving rows update their day without rescanning
    stored readings. Each ``batch_id`` is recorded, so replaying a batch has no further effect.
    """
    batch = Batch(f"batch {batch_id}")
    store.write(TELEMETRY, readings, "append", batch=batch)
    summary_table = store.table(SUMMARY_TABLE)
    if summary_table.has(batch):
        return

    def merge_daily_sums(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        grouped = incoming.unionByName(stored).groupBy("day", "equipment_id")
        return grouped.agg(*sum_exprs, F.max("last_batch").alias("last_batch"))

    batch_summary_df = (
        readings.filter(F.col("reading_ts").isNotNull())
        .groupBy(day_of("reading_ts").alias("day"), "equipment_id")
        .agg(
            F.count("*").alias("readings"),
            F.count(finite("throughput_tph")).alias("tph_values"),
            F.sum(finite("throughput_tph")).alias("tph_sum"),
            F.sum(finite("power_kw")).alias("kw_sum"),
            F.lit(batch_id).alias("last_batch"),
        )
    )
    merge_into(summary_table, batch_summary_df, merge_daily_sums, batch)


def read_summary(store: Store) -> DataFrame:
    """Return the daily summary of all batches loaded so far."""
    summary_df = store.table(SUMMARY_TABLE).read()
    return summary_df.select(
        "day",
        "equipment_id",
        "readings",
        F.try_divide("tph_sum", "tph_values").alias("avg_tph"),
        per_reading("tph_sum").alias("total_tons"),
        per_reading("kw_sum").alias("total_kwh"),
        specific_energy("kw_sum", "tph_sum").alias("specific_energy_kwhpt"),
        "last_batch",
    )


def merge_readings(store: Store, readings: DataFrame, merge_id: str) -> None:
    """Upsert readings into the table keyed by timestamp and machine.

    The row with the latest ``load_ts`` is kept, and ties keep the existing row. Day partitions
    without incoming rows are not rewritten. Rows with an incomplete key are quarantined in a
    separate table.
    """
    batch = Batch(f"merge {merge_id}")
    readings = replace_nan_with_null(readings)
    store.table(UNKEYED_TABLE).write(readings.filter(~has_key()), "append", batch=batch)
    sort_columns = ["day", *TELEMETRY.sort_order]
    deduplicate = partial(
        best_per_key, keys=sort_columns, precedence=["load_ts", *TIE_BREAKERS]
    )
    incoming = merge_and_repartition_by_range(
        with_day(readings.filter(has_key()), TELEMETRY), sort_columns, deduplicate
    )
    incoming = incoming.withColumns(
        {"merge_id": F.lit(merge_id), "outcome": F.lit("inserted")}
    )
    table = store.table(KEYED_TABLE)
    if table.exists():
        merge_into(table, incoming, _keep_latest, batch, TELEMETRY.sort_order)
    else:
        table.write(incoming, batch=batch, sort_by=TELEMETRY.sort_order, arranged=True)


def read_merged(store: Store, merge_id: str) -> DataFrame:
    """Return the keyed readings with their outcome for ``merge_id``: inserted, updated or kept."""
    outcome = F.when(F.col("merge_id") == merge_id, F.col("outcome")).otherwise("kept")
    return (
        store.table(KEYED_TABLE)
        .read()
        .select(*TELEMETRY.columns, outcome.alias("outcome"))
    )


def telemetry_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write telemetry deduplicated by key, upsert the resent readings and return the result."""
    source = Store(spark, location)
    target = Store.for_output(spark, output, "upsert")
    for spec in (TELEMETRY, RESENDS):
        # A deterministic ID lets reruns skip merged input. It is short because every row stores it.
        source_revision = f"{source.location}/{spec.name} {source.revision(spec)}"
        merge_id = blake2s(source_revision.encode(), digest_size=8).hexdigest()
        merge_readings(target, source.read(spec), merge_id)
    return read_merged(target, merge_id)


def compact_telemetry(spark: SparkSession, location: str) -> DataFrame:
    """Compact small ingestion files into day partitions sorted by machine and timestamp.

    The new files replace the old ones only after the write completes and the row count is
    validated. Rows are partitioned by reading date, regardless of their previous partition.
    Returns one summary row per day of the compacted table.
    """
    table = Store(spark, location).table(TELEMETRY.name)
    source_df = table.read()
    compacted_df = table.write(
        with_day(source_df, TELEMETRY),
        sort_by=TELEMETRY.sort_order,
        expect_rows=source_df.count(),
    )
    return compacted_df.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("equipment_id").alias("machines"),
        # Dates have low cardinality, and a set avoids the row expansion of a second count_distinct.
        F.size(F.collect_set(day_of("load_ts"))).cast("long").alias("arrival_days"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
    )


def _keep_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the latest row per key, using a Bloom filter to limit the joins to possible matches."""
    join_keys = list(READING_KEY)
    unmatched_df, candidates_df = KeyBloomFilter(incoming, join_keys).split(stored)
    matched_df = candidates_df.join(incoming, join_keys, "left_semi").selectExpr(
        *join_keys, "load_ts AS rival_ts"
    )
    upserts_df = materialize(
        incoming.join(matched_df, join_keys, "left")
        .filter("rival_ts IS NULL OR load_ts > rival_ts")
        .withColumn("outcome", F.expr("if(rival_ts IS NULL, outcome, 'updated')"))
        .drop("rival_ts")
    )
    return upserts_df.unionByName(
        candidates_df.join(upserts_df, join_keys, "left_anti")
    ).unionByName(unmatched_df)
