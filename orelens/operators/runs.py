"""Detect runs of consecutive equal values in a signal. Runs can span data gaps and midnight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.measures import (
    MACHINE_KEY,
    READING_KEY,
    SENSORS,
    has_key,
    is_running,
)
from orelens.functions.numbers import finite
from orelens.operators.moments import apply_per_machine_timeline
from orelens.operators.ordered import (
    Scan,
    lead,
    last_non_null_before,
    lag,
    row_position,
    running_sum,
)
from orelens.operators.selection import explode_sensors


def status_runs(readings: DataFrame) -> DataFrame:
    """Return each machine's running and stopped periods. Timestamp ties resolve to running."""

    def find_runs(timeline: DataFrame, scan: Scan) -> DataFrame:
        flagged = scan(
            timeline,
            MACHINE_KEY,
            ["reading_ts"],
            position=row_position(),
            previous_status=lag("status"),
            next_status=lead("status"),
            next_ts=lead("reading_ts"),
        ).selectExpr(
            *READING_KEY,
            "status",
            "NOT status <=> previous_status AS opens",
            "if(status <=> next_status, NULL, (reading_ts, position, next_ts)) AS close",
        )
        # The second scan pairs each run's start with its end, so it only needs the boundary rows.
        boundaries = flagged.filter("opens OR close IS NOT NULL")
        return (
            scan(
                boundaries,
                MACHINE_KEY,
                ["reading_ts"],
                before=lag("close"),
                after=lead("close"),
            )
            .filter("opens")
            .withColumn("close", F.coalesce("close", "after"))
            .selectExpr(
                "equipment_id",
                "reading_ts AS first_ts",
                "close.reading_ts AS last_ts",
                "status",
                "close.position - coalesce(before.position, 0) AS samples",
                "close.next_ts",
            )
        )

    statuses = readings.filter(has_key() & F.col("status").isin(0, 1)).select(
        *READING_KEY, "status"
    )
    return apply_per_machine_timeline(
        statuses, [F.max("status").alias("status")], find_runs
    )


def stuck_sensors(readings: DataFrame, min_samples: int = 12) -> DataFrame:
    """Find runs in which a sensor on a running machine repeats the same non-zero value.

    All four sensors share one scan. Only the few values equal to the previous value are then
    unpivoted by sensor and grouped into runs.
    """

    def build_repeat_fields(sensor: str) -> list[Column]:
        return [
            F.expr(f"if({sensor} = {sensor}_before, {sensor}, NULL) AS stuck_value"),
            F.col(f"{sensor}_before_ts").alias("before_ts"),
            F.col(f"{sensor}_position").alias("position"),
        ]

    def find_runs(timeline: DataFrame, scan: Scan) -> DataFrame:
        window_exprs = {}
        for sensor in SENSORS:
            has_value = F.isnotnull(sensor)
            window_exprs[f"{sensor}_before"] = last_non_null_before(sensor)
            window_exprs[f"{sensor}_before_ts"] = last_non_null_before(
                F.when(has_value, F.col("reading_ts"))
            )
            window_exprs[f"{sensor}_position"] = running_sum(has_value.cast("int"))
        repeats = (
            scan(timeline, MACHINE_KEY, ["reading_ts"], **window_exprs)
            .filter(" OR ".join(f"{sensor} = {sensor}_before" for sensor in SENSORS))
            .select(*READING_KEY, explode_sensors(SENSORS, build_repeat_fields))
            .filter("stuck_value != 0")
        )
        # Gaps and islands: `position - place` is constant within a run of consecutive repeats.
        return (
            scan(repeats, [*MACHINE_KEY, "sensor"], ["position"], place=row_position())
            .groupBy(*MACHINE_KEY, "sensor", F.expr("position - place AS run"))
            .agg(
                F.min("before_ts").alias("first_ts"),
                F.max("reading_ts").alias("last_ts"),
                F.max("stuck_value").alias("stuck_value"),
                (F.count("*") + 1).alias("samples"),
            )
        )

    running_readings = readings.filter(has_key() & is_running()).select(
        *READING_KEY, *SENSORS
    )
    runs = apply_per_machine_timeline(
        running_readings, [F.max(finite(s)).alias(s) for s in SENSORS], find_runs
    )
    return runs.filter(F.col("samples") >= min_samples).drop("run")
