"""Compare machine performance to targets. If a machine has several, the strictest applies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orelens.functions.clock import day_of
from orelens.functions.measures import (
    has_key,
    is_running,
    is_valid,
    utilization_pct,
    valid_or_null,
)
from orelens.functions.numbers import (
    FLOAT_TOLERANCE,
    finite,
    null_to_false,
    percent,
    round_to_tolerance,
)
from orelens.operators.kpis import machine_days
from orelens.operators.lookups import deduplicate_equipment, strictest_targets
from orelens.operators.ordered import Scan, apply_per_group, row_position
from orelens.scratch import materialize


def utilization_against_target(
    readings: DataFrame, benchmarks: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Compare daily utilization to its target, and running throughput to nameplate capacity."""
    daily_df = (
        readings.filter(has_key())
        .groupBy(day_of("reading_ts").alias("day"), "equipment_id")
        .agg(
            utilization_pct().alias("utilization_pct"),
            F.avg(F.when(is_running(), finite("throughput_tph"))).alias("running_tph"),
        )
    )
    meets_target = F.col("utilization_pct") >= F.col("target_utilization_pct")
    load_pct = F.when(
        F.col("nameplate_tph") > 0, percent("running_tph", "nameplate_tph")
    )
    return (
        daily_df.join(strictest_targets(benchmarks), "equipment_id", "left")
        .join(deduplicate_equipment(equipment), "equipment_id", "left")
        .select(
            "day",
            "equipment_id",
            "utilization_pct",
            "target_utilization_pct",
            null_to_false(meets_target).alias("meets_target"),
            "running_tph",
            "nameplate_tph",
            load_pct.alias("nameplate_load_pct"),
        )
    )


def equipment_effectiveness(readings: DataFrame, equipment: DataFrame) -> DataFrame:
    """Compute each machine's daily output and losses as percentages of nameplate capacity.

    Effectiveness, availability loss (stops) and performance loss (low feed) sum to 100.
    Effectiveness is 0 if the machine never ran, and null if it ran without a nameplate capacity
    or valid throughput. ``loss_rank`` 1 is the day's least effective machine.
    """

    def add_loss_rank(df: DataFrame, scan: Scan) -> DataFrame:
        sort_order = [
            round_to_tolerance("effectiveness_pct").asc_nulls_last(),
            "equipment_id",
        ]
        return scan(df, ["day"], sort_order, loss_rank=row_position())

    availability = F.col("availability_pct")
    nameplates_df = deduplicate_equipment(equipment.filter("nameplate_tph > 0"))
    performance = percent("running_tph", "nameplate_tph")
    effectiveness = F.when(availability == 0, 0.0).otherwise(
        availability * performance / 100
    )
    daily_df = (
        readings.filter(has_key())
        .groupBy(day_of("reading_ts").alias("day"), "equipment_id")
        .agg(
            utilization_pct().alias("availability_pct"),
            F.avg(F.when(is_running(), valid_or_null("throughput_tph"))).alias(
                "running_tph"
            ),
        )
        .join(nameplates_df, "equipment_id", "left")
        .select(
            "day",
            "equipment_id",
            "nameplate_tph",
            availability,
            performance.alias("performance_pct"),
            effectiveness.alias("effectiveness_pct"),
            (100 - availability).alias("availability_loss_pct"),
            (availability - effectiveness).alias("performance_loss_pct"),
        )
    )
    rank_or_null = F.when(
        F.isnotnull("effectiveness_pct"), F.col("loss_rank").cast("int")
    )
    return apply_per_group(materialize(daily_df), ["day"], add_loss_rank).withColumn(
        "loss_rank", rank_or_null
    )


def worst_energy_ranking(
    readings: DataFrame, benchmarks: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` machines by energy used above the target for their tonnage."""
    allowed_kwh = F.col("max_specific_energy_kwhpt") * F.col("total_tons")
    rank_window = Window.partitionBy("day").orderBy(
        round_to_tolerance("excess_kwh").desc(), "equipment_id"
    )
    return (
        machine_days(readings.filter(is_valid("throughput_tph", "power_kw")))
        .join(strictest_targets(benchmarks), "equipment_id")
        .withColumn("excess_kwh", F.col("total_kwh") - allowed_kwh)
        .filter(F.col("excess_kwh") > FLOAT_TOLERANCE)
        .withColumn("position", F.row_number().over(rank_window))
        # Spark also applies this limit before the shuffle, so no task ranks all machines for a day.
        .filter(F.col("position") <= top_n)
        .select(
            "day",
            "position",
            "equipment_id",
            "total_tons",
            "total_kwh",
            "max_specific_energy_kwhpt",
            "excess_kwh",
        )
    )


def target_miss_streaks(
    readings: DataFrame, benchmarks: DataFrame, min_days: int = 2
) -> DataFrame:
    """Find streaks of consecutive days when a machine's mean throughput was below its minimum."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("equipment_id").orderBy("day"))
    return (
        machine_days(readings)
        .join(strictest_targets(benchmarks), "equipment_id")
        .filter(round_to_tolerance("avg_tph") < F.col("min_throughput_tph"))
        .withColumn("streak", F.unix_date("day") - row_number)
        .groupBy("equipment_id", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("streak_days"),
            F.max("min_throughput_tph").alias("min_throughput_tph"),
            F.min("avg_tph").alias("worst_avg_tph"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("streak")
    )
