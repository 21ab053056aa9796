"""Data quality audits that write findings to the audit log or rows to a quarantine table.

Each reads the store at ``location`` and writes to the one at ``output``, which may be the same.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.functions.clock import DateLike, utc_now
from orelens.functions.measures import MACHINE_KEY, READING_KEY
from orelens.operators import audits
from orelens.operators.quality import classify_readings
from orelens.operators.skew import repartition_by_range
from orelens.plans.concurrently import run_concurrently
from orelens.scratch import materialize
from orelens.sources.schemas import (
    ASSAYS,
    AUDIT_LOG,
    BENCHMARKS,
    DOWNTIME,
    EQUIPMENT,
    PRICES,
    TELEMETRY,
)
from orelens.sources.store import Batch, Store, with_day

CLEAN_TABLE = "telemetry_clean"
QUARANTINE_TABLE = "telemetry_quarantine"

# Table constraints declared by the data model. They are not enforced on load.
CONSTRAINTS = {
    TELEMETRY: {"required": ("reading_ts", "equipment_id", "area"), "key": READING_KEY},
    DOWNTIME: {"required": ("equipment_id", "start_ts", "end_ts")},
    EQUIPMENT: {"required": ("area",), "key": MACHINE_KEY},
    BENCHMARKS: {"key": MACHINE_KEY},
    ASSAYS: {"key": ("assay_date",)},
    PRICES: {"key": ("price_date",)},
}
TABLES_REFERENCING_EQUIPMENT = (TELEMETRY, DOWNTIME, BENCHMARKS)


def append_findings(
    store: Store, findings: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Log findings with the next sequential IDs and a UTC timestamp, and return the new entries."""
    last_id = store.table(AUDIT_LOG.name).version.last_id
    if last_id is None:
        last_id = store.read_or_empty(AUDIT_LOG).agg(F.max("dq_id")).first()[0] or 0
    entries_df, last_id = _assign_sequential_ids(findings, "dq_id", last_id + 1)
    entries_df = entries_df.withColumn("created_ts", utc_now()).select(
        *AUDIT_LOG.columns
    )
    return store.write(AUDIT_LOG, entries_df, "append", batch=batch, last_id=last_id)


def audit_append(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Audit all telemetry, log every finding even if it was logged before, and return the log."""
    target = Store.for_output(spark, output, "audit")
    log_findings(spark, location, target.location)
    return target.read(AUDIT_LOG)


def log_findings(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    day: DateLike | None = None,
) -> DataFrame:
    """Audit telemetry for one day or all days, and return only the newly logged entries."""
    source = Store(spark, location)
    findings = audits.audit_readings(source.read(TELEMETRY, day))
    return append_findings(_ensure_audit_log(source, output), findings)


def audit_orphan_keys(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Log and return machine IDs referenced by other tables but absent from the equipment table."""
    source = Store(spark, location)
    referencing_tables = {
        spec.name: source.read(spec) for spec in TABLES_REFERENCING_EQUIPMENT
    }
    orphans_df = materialize(
        audits.find_orphan_keys(referencing_tables, source.read(EQUIPMENT))
    )
    append_findings(
        _ensure_audit_log(source, output),
        audits.to_findings(
            orphans_df,
            orphans_df.table_name,
            orphans_df.equipment_id,
            F.lit("orphan_key"),
        ),
    )
    return orphans_df


def audit_constraints(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Count required-column and primary key violations, and log the failed checks."""
    source = Store(spark, location)
    checks = (
        audits.check_constraints(source.read(spec), spec.export_name, **constraints)
        for spec, constraints in CONSTRAINTS.items()
    )
    results_df = materialize(reduce(DataFrame.unionByName, checks))
    failed_df = results_df.filter(F.col("check_result") == "FAIL")
    append_findings(
        _ensure_audit_log(source, output),
        audits.to_findings(
            failed_df,
            failed_df.table_name,
            failed_df.column_names,
            failed_df.check_name,
        ),
    )
    return results_df


def telemetry_quarantine(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write valid, deduplicated readings to the clean table and quarantine all other rows.

    Returns the union of both tables with a ``verdict`` column.
    """
    source = Store(spark, location)
    target = Store.for_output(spark, output, "quarantine")
    readings = source.read(TELEMETRY)
    sort_order = TELEMETRY.sort_order
    classified_df = with_day(
        classify_readings(readings, source.read(EQUIPMENT)), TELEMETRY
    )
    is_clean = F.col("verdict") == "clean"
    clean_df = repartition_by_range(
        classified_df.filter(is_clean).drop("verdict"),
        ["day", *sort_order],
        readings.count(),
    )
    clean_table = target.table(CLEAN_TABLE)
    quarantine_table = target.table(QUARANTINE_TABLE)
    write_jobs = (
        partial(clean_table.write, clean_df, sort_by=sort_order, arranged=True),
        partial(
            quarantine_table.write, classified_df.filter(~is_clean), sort_by=sort_order
        ),
    )
    run_concurrently(spark, write_jobs)
    combined_df = (
        clean_table.read()
        .withColumn("verdict", F.lit("clean"))
        .unionByName(quarantine_table.read())
    )
    return combined_df.drop("day")


def _ensure_audit_log(source: Store, output: str | None) -> Store:
    """Return the output store, copying the source's audit log into it if it has none yet."""
    target = Store.for_output(source.spark, output, "audit")
    if source.has(AUDIT_LOG) and not target.has(AUDIT_LOG):
        target.write(AUDIT_LOG, source.read(AUDIT_LOG))
    return target


def _assign_sequential_ids(
    df: DataFrame, name: str, next_id: int
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs partition by partition, without a sort. Return ``(df, last_id)``."""
    indexed_df = materialize(
        df.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        indexed_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id], next_id = next_id - min_id, next_id + row_count
    sequential_id = F.expr(f"_id + array({', '.join(map(str, offsets))})[_part]")
    return indexed_df.withColumn(name, sequential_id).drop("_part", "_id"), next_id - 1
