"""Streaming ingestion and data quality auditing of telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orelens.functions.measures import READING_KEY, VALID_RANGES, total_kwh, total_tons
from orelens.operators.audits import to_reading_findings
from orelens.operators.integrity import violates_any_rule
from orelens.operators.skew import repartition_by_keys, merge_and_repartition_by_range
from orelens.plans.audit import append_findings
from orelens.sources.csv_input import CsvInbox, read_csv_lines
from orelens.sources.schemas import AUDIT_LOG, TELEMETRY
from orelens.sources.store import Batch, Store, with_day
from orelens.sources.updates import read_matching_partitions
from orelens.streaming.runner import FILE_SOURCE_OPTIONS, start_stream

SEEN_KEYS_TABLE = "seen_keys"


def start_csv_ingest(
    inbox: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each ``telemetry.csv`` that lands below the inbox to the store, exactly once.

    Files must land whole, for instance by a rename. Every row records its ``source_file``.
    """

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        store.write(
            TELEMETRY,
            CsvInbox(lines, [TELEMETRY]).read(TELEMETRY),
            "append",
            batch=batch,
        )

    store.ensure_tables()
    reader = store.spark.readStream.options(**FILE_SOURCE_OPTIONS)
    return start_stream(
        read_csv_lines(reader, inbox, [TELEMETRY]),
        store,
        "csv_ingest",
        process_batch,
        every,
    )


def ingest_report(store: Store) -> DataFrame:
    """Return reading counts, file counts and totals per day and machine, including null keys."""
    telemetry = store.read_all_columns(TELEMETRY)
    source_file = (
        F.col("source_file") if "source_file" in telemetry.columns else F.lit(None)
    )
    return telemetry.groupBy("day", "equipment_id").agg(
        F.count("*").alias("readings"),
        F.count_distinct(source_file).alias("files"),
        total_tons().alias("total_tons"),
        total_kwh().alias("total_kwh"),
    )


def start_audit(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Audit incoming readings for duplicate keys and out-of-range values, logging each finding once.

    A finding is new if its key fails a check after this batch but did not fail it before. This only
    requires the seen keys in the batch's day partitions, so the audit log is never read.
    """
    sort_columns = ["day", *READING_KEY]

    def sum_counts_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*sort_columns).agg(
            *(F.sum(name).alias(name) for name in ("copies", "invalid"))
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        keys_table = store.table(SEEN_KEYS_TABLE)
        staged_keys = keys_table.draft(
            merge_and_repartition_by_range(batch_df, sort_columns, sum_counts_by_key)
        )
        existing = read_matching_partitions(keys_table, staged_keys.rows).withColumn(
            "earlier", F.lit(1)
        )
        combined = staged_keys.rows.withColumn("earlier", F.lit(0)).unionByName(
            existing
        )
        combined = repartition_by_keys(combined, READING_KEY, combined.count())
        newly_failed_checks = F.array(
            F.expr(
                "if(sum(copies) > 1 AND sum(copies * earlier) <= 1, 'duplicate_key', NULL)"
            ),
            F.expr(
                "if(sum(invalid) > 0 AND sum(invalid * earlier) = 0, 'out_of_range', NULL)"
            ),
        )
        failures = combined.groupBy(*READING_KEY).agg(
            F.array_compact(newly_failed_checks).alias("checks")
        )
        failures = failures.withColumn("check_name", F.explode("checks"))
        # Commit the keys last, so a retried batch produces the same findings.
        append_findings(
            store, to_reading_findings(failures, F.col("check_name")).distinct(), batch
        )
        keys_table.append_draft(staged_keys, batch)

    invalid_flag = (
        F.when(violates_any_rule(readings, VALID_RANGES), 1)
        .otherwise(0)
        .alias("invalid")
    )
    flagged = with_day(
        readings.select(*READING_KEY, F.lit(1).alias("copies"), invalid_flag), TELEMETRY
    )
    store.ensure_tables([AUDIT_LOG])
    return start_stream(flagged, store, "audit", process_batch, every)
