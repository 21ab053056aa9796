"""Audits of the plant tables, and the findings that they leave in the audit log.

Audits only report. No row is removed or repaired because of a finding.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelens.functions.clock import day_of, minutes_between
from orelens.functions.measures import MACHINE_KEY, READING_KEY, VALID_RANGES
from orelens.functions.numbers import finite, sum_or_zero
from orelens.functions.text import normalize_id, record_key
from orelens.operators.integrity import RangeRules, violates_any_rule, check_duplicates
from orelens.operators.ordered import Scan, lead, max_before, apply_per_group
from orelens.operators.outages import EVENT_KEY, is_valid_interval
from orelens.scratch import materialize
from orelens.sources.schemas import TELEMETRY

SEVERITIES = {
    "duplicate_key": "HIGH",
    "out_of_range": "MEDIUM",
    "orphan_key": "MEDIUM",
    "not_null": "HIGH",
    "primary_key": "HIGH",
}
DURATION_TOLERANCE_MIN = 1


def to_findings(
    rows: DataFrame, table_name: Column, key: Column, check_name: Column
) -> DataFrame:
    """The rows in the shape of the audit log, still without an id and an insert time."""
    severities = F.map_from_arrays(
        F.lit(list(SEVERITIES)), F.lit(list(SEVERITIES.values()))
    )
    return rows.select(
        table_name.alias("table_name"),
        key.alias("record_key"),
        check_name.alias("check_name"),
        F.lit("FAIL").alias("check_result"),
        severities[check_name].alias("severity"),
    )


def to_reading_findings(readings: DataFrame, check_name: Column) -> DataFrame:
    """One finding for each of these rows, under its time and machine."""
    return to_findings(
        readings, F.lit(TELEMETRY.name), record_key(*READING_KEY), check_name
    )


def audit_duplicate_keys(readings: DataFrame) -> DataFrame:
    """One finding per key that several readings share."""
    return to_reading_findings(
        check_duplicates(readings, READING_KEY), F.lit("duplicate_key")
    )


def audit_out_of_range(
    readings: DataFrame, rules: RangeRules = VALID_RANGES
) -> DataFrame:
    """One finding per key, however many of its readings break however many rules."""
    keys = (
        readings.filter(violates_any_rule(readings, rules))
        .select(*READING_KEY)
        .distinct()
    )
    return to_reading_findings(keys, F.lit("out_of_range"))


def audit_readings(readings: DataFrame, rules: RangeRules = VALID_RANGES) -> DataFrame:
    """The findings that every load logs: repeated keys and keys with a value out of range."""
    return audit_duplicate_keys(readings).unionByName(
        audit_out_of_range(readings, rules)
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], equipment: DataFrame
) -> DataFrame:
    """Machines that the named tables refer to but the register lacks, with their row counts."""
    counts = (
        rows.filter(F.col("equipment_id").isNotNull())
        .groupBy(F.lit(name).alias("table_name"), "equipment_id")
        .agg(F.count("*").alias("row_count"))
        for name, rows in tables.items()
    )
    # An anti join would be moved below the aggregates and meet every reading; this one is not.
    register = equipment.select(
        "equipment_id", F.lit(True).alias("registered")
    ).distinct()
    return (
        reduce(DataFrame.unionByName, counts)
        .join(register, "equipment_id", "left")
        .filter(F.col("registered").isNull())
        .select("table_name", "equipment_id", "row_count")
    )


def suggest_orphan_id_matches(
    readings: DataFrame, others: Sequence[DataFrame], equipment: DataFrame
) -> DataFrame:
    """For each id that the register lacks, the registered one that differs only in case or padding.

    Of several ``candidates``, that with the most readings is suggested, and then the smallest.
    Rows are counted per id first, so the rest of the work is as large as the fleet.
    """

    def mentions(rows: DataFrame, source: str) -> DataFrame:
        return rows.select("equipment_id", F.lit(source).alias("source")).dropna()

    tables = [mentions(readings, "readings"), mentions(equipment, "register")]
    ids = materialize(
        reduce(
            DataFrame.union, [*tables, *(mentions(rows, "other") for rows in others)]
        )
        .groupBy("equipment_id")
        .agg(
            F.expr("count_if(source != 'register') AS row_count"),
            F.expr("count_if(source = 'readings') AS readings"),
            F.expr("bool_or(source = 'register') AS registered"),
        )
        .withColumn("plain", normalize_id("equipment_id"))
    )
    likeliest = F.min(F.struct(-F.col("readings"), "equipment_id"))["equipment_id"]
    candidates = (
        ids.filter("registered AND plain != ''")
        .groupBy("plain")
        .agg(F.count("*").alias("candidates"), likeliest.alias("suggested_id"))
    )
    orphans = ids.filter("NOT registered").join(candidates, "plain", "left").fillna(0)
    orphan_id = F.col("equipment_id").alias("orphan_id")
    return orphans.select(orphan_id, "row_count", "candidates", "suggested_id")


def check_constraints(
    rows: DataFrame,
    table_name: str,
    required: Sequence[str] = (),
    key: Sequence[str] = (),
) -> DataFrame:
    """One row per required column, and one for the primary key, counting the rows that fail.

    A row fails the key when it holds a null there or shares it with another. One scan serves all.
    """
    counts = [F.count("*").alias("rows")]
    counts += [
        F.count_if(F.col(name).isNull()).alias(f"null_{name}") for name in required
    ]
    failures = [("not_null", name, sum_or_zero(f"null_{name}")) for name in required]
    if key:
        bad_key = F.greatest(F.col("rows") > 1, *(F.col(name).isNull() for name in key))
        failures.append(
            ("primary_key", ",".join(key), sum_or_zero(F.when(bad_key, F.col("rows"))))
        )
    checks = F.array(
        *(
            F.struct(
                F.lit(check).alias("name"),
                F.lit(on).alias("on"),
                failed.alias("failed"),
            )
            for check, on, failed in failures
        )
    )
    return (
        rows.groupBy(*key)
        .agg(*counts)
        .agg(sum_or_zero("rows").alias("checked_rows"), checks.alias("checks"))
        .select("checked_rows", F.inline("checks"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("name").alias("check_name"),
            F.col("on").alias("column_names"),
            "checked_rows",
            F.col("failed").alias("failed_rows"),
            F.when(F.col("failed") == 0, "PASS")
            .otherwise("FAIL")
            .alias("check_result"),
        )
    )


def audit_downtime(events: DataFrame) -> DataFrame:
    """Each event once per failed check: incomplete, reversed, wrong_duration or overlapping."""

    def overlapping(intervals: DataFrame, scan: Scan) -> DataFrame:
        # In start order, an event overlaps an earlier one exactly when their greatest end passes
        # its start, and a later one exactly when the very next start precedes its end.
        swept = scan(
            intervals,
            MACHINE_KEY,
            ["start_ts"],
            earlier_end=max_before("end_ts"),
            next_start=lead("start_ts"),
        )
        return swept.filter("earlier_end > start_ts OR next_start < end_ts").select(
            *intervals.columns, F.lit("overlapping").alias("check_name")
        )

    entries = events.select(*EVENT_KEY, finite("duration_min").alias("duration_min"))
    error_min = F.abs(F.col("duration_min") - minutes_between("start_ts", "end_ts"))
    row_checks = {
        "incomplete": F.greatest(*(F.col(name).isNull() for name in entries.columns)),
        "reversed": F.col("end_ts") < F.col("start_ts"),
        "wrong_duration": error_min > DURATION_TOLERANCE_MIN,
    }
    failed = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in row_checks.items()))
    )
    return entries.withColumn("check_name", F.explode(failed)).unionByName(
        apply_per_group(entries.filter(is_valid_interval()), MACHINE_KEY, overlapping)
    )


def summarize_audit_log(log: DataFrame) -> DataFrame:
    """Entries, distinct findings, first-time findings and machines per log day and check.

    Older loads ended range keys with the table's name. That ending is ignored, so that the same
    finding is recognised in both spellings.
    """
    finding = ("table_name", "check_name", "key")
    machine = F.nullif(F.get(F.split("key", r"\|", 2), 1), F.lit("null"))
    first_logged = F.min("log_day").over(Window.partitionBy(*finding))
    return (
        log.withColumn(
            "key", F.regexp_replace("record_key", rf"\|{TELEMETRY.name}\z", "")
        )
        .groupBy(*finding, "severity", day_of("created_ts").alias("log_day"))
        .agg(F.count("*").alias("entries"))
        .withColumn("is_new", F.col("log_day") == first_logged)
        .groupBy("log_day", "table_name", "check_name", "severity")
        .agg(
            F.sum("entries").alias("entries"),
            F.count("*").alias("findings"),
            F.count_if("is_new").alias("new_findings"),
            F.count_distinct(machine).alias("machines"),
        )
    )
