"""Jobs that write reports for end users and downstream tools.

Each reads the store at ``location``, writes under ``output`` and returns the written data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.functions.clock import DateLike
from orelens.operators import kpis, production, series, sketches
from orelens.operators.selection import (
    filter_by_machine,
    filter_by_machines,
    filter_registered,
    filter_unregistered,
)
from orelens.plans.concurrently import run_concurrently
from orelens.scratch import materialize
from orelens.sources.csv_export import export_daily_csv, read_daily_csv
from orelens.sources.schemas import ASSAYS, DOWNTIME, EQUIPMENT, PRICES, TELEMETRY
from orelens.sources.store import Store, Table

SUMMARY_EXPORT = "daily_summary"
SERIES_TABLE = "daily_series"
MART_TABLE = "equipment_day_mart"
SKETCH_TABLE = "arrival_sketches"


def daily_summary(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    day: DateLike | None = None,
) -> DataFrame:
    """Export every machine's throughput, tons and energy as ``{day}_daily_summary.csv``."""
    summary_df = materialize(
        kpis.daily_summary(Store(spark, location).read(TELEMETRY, day))
    )
    output_dir = Store.for_output(spark, output, "report").location
    export_daily_csv(summary_df, output_dir, SUMMARY_EXPORT, sort_by=["equipment_id"])
    return summary_df


def export_daily_summaries(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export the daily summary, then read back all summary files, including earlier exports."""
    output_dir = Store.for_output(spark, output, "report").location
    schema = daily_summary(spark, location, output_dir).drop("day").schema
    return read_daily_csv(spark, output_dir, SUMMARY_EXPORT, schema)


def daily_report(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    day: DateLike | None = None,
    machines: Sequence[str] | None = None,
) -> DataFrame:
    """Write the chart series for the selected machines and export the summary for all machines.

    ``machines`` defaults to all registered machines. A rerun overwrites the series for the
    requested days and machines, even those that no longer have readings, and preserves the rest.
    """
    source = Store(spark, location)
    target = Store.for_output(spark, output, "report")
    equipment = source.read(EQUIPMENT) if machines is None else None

    def filter_selected(df: DataFrame) -> DataFrame:
        if equipment is None:
            return filter_by_machines(df, machines)
        return filter_registered(df, equipment)

    def filter_unselected(df: DataFrame) -> DataFrame:
        if equipment is None:
            return df.filter(~F.col("equipment_id").isin(list(machines)))
        return filter_unregistered(df, equipment)

    def write_series() -> DataFrame:
        table = target.table(SERIES_TABLE)
        sort_order = ["equipment_id", *series.SERIES_ORDER]
        series_df = series.report_series(
            filter_by_machines(source.read(TELEMETRY, day), machines), equipment
        )
        if not table.exists():
            return _overwrite_table_or_day(table, series_df, day, sort_order)
        unselected_df = filter_unselected(table.read(None if day is None else [day]))
        return filter_selected(
            _overwrite_table_or_day(
                table, series_df.unionByName(unselected_df), day, sort_order
            )
        )

    export_summary = partial(daily_summary, spark, location, target.location, day)
    written_df, _ = run_concurrently(spark, [write_series, export_summary])
    return written_df


def read_series(
    spark: SparkSession, output: str, day: DateLike, machine: str
) -> DataFrame:
    """Read one machine's series for one day from a written report, sorted by time.

    Partition pruning and row group skipping limit the scan to that day and machine. Partitioning
    by machine would do the same, but would create one small file per machine and day.
    """
    series_df = filter_by_machine(
        Store(spark, output).table(SERIES_TABLE).read([day]), machine
    )
    return series_df.orderBy(*series.SERIES_ORDER)


def equipment_day_mart(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    day: DateLike | None = None,
) -> DataFrame:
    """Publish a reporting mart with one wide row per machine and day, for one day or all days."""
    source = Store(spark, location)
    mart_df = production.build_equipment_day_mart(
        source.read(TELEMETRY, day),
        source.read(DOWNTIME, day),
        source.read(EQUIPMENT),
        source.read(ASSAYS),
        source.read(PRICES),
    )
    table = Store.for_output(spark, output, "mart").table(MART_TABLE)
    return _overwrite_table_or_day(table, mart_df, day, ["equipment_id"])


def approx_distinct_readings(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Store a small sketch per arrival day, and estimate distinct readings and machines from them.

    Comparing the estimates with exact row counts gives the duplicate rate without shuffling keys.
    """
    sketches_df = sketches.arrival_sketches(Store(spark, location).read(TELEMETRY))
    written_df = (
        Store.for_output(spark, output, "sketches")
        .table(SKETCH_TABLE)
        .write(sketches_df)
    )
    return sketches.estimate_distinct_counts(written_df).orderBy(
        F.asc_nulls_last("load_day")
    )


def _overwrite_table_or_day(
    table: Table, df: DataFrame, day: DateLike | None, sort_order: Sequence[str]
) -> DataFrame:
    """Overwrite the whole table, or only the given day's partition, even if ``df`` is empty."""
    if day is None:
        return table.write(df, sort_by=sort_order)
    return table.write(df, "replace_days", days=[day], sort_by=sort_order)
