"""Data quality checks and audit queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orelens.functions.clock import DateLike
from orelens.functions.measures import READING_KEY, VALID_RANGES
from orelens.operators import audits, integrity, quality, runs
from orelens.operators.integrity import RangeRules
from orelens.operators.selection import replace_nan_with_null
from orelens.sources.schemas import (
    AUDIT_LOG,
    BENCHMARKS,
    DOWNTIME,
    EQUIPMENT,
    TELEMETRY,
    TableSpec,
)
from orelens.sources.store import Store


def check_duplicates(
    spark: SparkSession,
    location: str,
    table: TableSpec = TELEMETRY,
    keys: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Return the keys that occur more than once in a table."""
    return integrity.check_duplicates(Store(spark, location).read(table), keys)


def mark_duplicates(
    spark: SparkSession,
    location: str,
    table: TableSpec = TELEMETRY,
    keys: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Return all rows with a duplicate-key flag, so that duplicates can be compared."""
    return integrity.mark_duplicates(
        replace_nan_with_null(Store(spark, location).read(table)), keys
    )


def check_ranges(
    spark: SparkSession,
    location: str,
    table: TableSpec = TELEMETRY,
    rules: RangeRules = VALID_RANGES,
) -> DataFrame:
    """Return each row once per range rule that it violates."""
    return replace_nan_with_null(
        integrity.check_ranges(Store(spark, location).read(table), rules)
    )


def audit_duplicate_keys(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Report duplicate telemetry keys as high-severity findings, one per record key."""
    return audits.audit_duplicate_keys(
        Store(spark, location).read(TELEMETRY, day)
    ).distinct()


def audit_out_of_range(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Report readings with out-of-range values as medium-severity findings, one per record key."""
    return audits.audit_out_of_range(
        Store(spark, location).read(TELEMETRY, day)
    ).distinct()


def audit_downtime(spark: SparkSession, location: str) -> DataFrame:
    """Report downtime entries that make the totals unreliable."""
    return audits.audit_downtime(Store(spark, location).read(DOWNTIME))


def audit_log_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the audit log over time, separating new findings from those repeated by reloads."""
    return audits.summarize_audit_log(Store(spark, location).read(AUDIT_LOG))


def orphan_id_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """Suggest the best-matching registered machine for each orphan equipment ID."""
    store = Store(spark, location)
    other_dfs = [store.read(DOWNTIME), store.read(BENCHMARKS)]
    return audits.suggest_orphan_id_matches(
        store.read(TELEMETRY), other_dfs, store.read(EQUIPMENT)
    )


def quality_scorecard(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Score the completeness, validity and timeliness of readings per machine and day."""
    return quality.quality_scorecard(Store(spark, location).read(TELEMETRY, day))


def cadence_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find gaps in each machine's five-minute reporting cadence."""
    return quality.cadence_gaps(Store(spark, location).read(TELEMETRY))


def stuck_sensors(
    spark: SparkSession, location: str, min_samples: int = 12
) -> DataFrame:
    """Detect sensors stuck at a constant value, which range checks miss."""
    return runs.stuck_sensors(Store(spark, location).read(TELEMETRY), min_samples)


def cleaned_kpi_comparison(
    spark: SparkSession, location: str, day: DateLike | None = None
) -> DataFrame:
    """Measure the impact of duplicate and out-of-range readings on daily tons and energy."""
    return quality.cleaned_kpi_comparison(Store(spark, location).read(TELEMETRY, day))
