"""Data quality metrics, validation and deduplication for sensor readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelens.functions.clock import minutes_interval, minutes_between, period_start
from orelens.functions.measures import (
    MACHINE_KEY,
    MACHINE_DAY_KEY,
    READING_KEY,
    READING_MINUTES,
    SENSORS,
    VALID_RANGES,
    has_key,
    per_reading,
    specific_energy,
    valid_or_null,
)
from orelens.functions.numbers import finite, nan_to_null, percent
from orelens.operators.integrity import violates_any_rule, check_duplicates
from orelens.operators.moments import aggregate_timestamps_by_day
from orelens.operators.ordered import Scan, apply_per_group, row_position
from orelens.operators.selection import replace_nan_with_null
from orelens.operators.skew import KeyBloomFilter, Lookup, apply_with_single_shuffle
from orelens.scratch import materialize, materialize_to_parquet

SLOTS_PER_DAY = 24 * 60 // READING_MINUTES
LATE_AFTER_MIN = 120

# Duplicates with the same load_ts are ranked by these columns in descending order.
TIE_BREAKERS = (*SENSORS, "status", "area")


def quality_scorecard(readings: DataFrame) -> DataFrame:
    """Count filled slots and duplicate, incomplete, out-of-range and late rows per machine-day."""
    quality_flags = {
        "missing_rows": F.greatest(
            *(nan_to_null(sensor).isNull() for sensor in SENSORS)
        ),
        "out_of_range_rows": violates_any_rule(readings, VALID_RANGES),
        "late_rows": F.col("load_ts")
        > F.col("reading_ts") + minutes_interval(LATE_AFTER_MIN),
    }
    slot_index = F.floor(
        (F.hour("reading_ts") * 60 + F.minute("reading_ts")) / READING_MINUTES
    )
    slots_filled = _bitmap_count_distinct(slot_index.cast("int"), SLOTS_PER_DAY)
    timestamp_aggs = [
        F.count("*").alias("copies"),
        *(F.count_if(name).alias(name) for name in quality_flags),
    ]
    daily_aggs = [
        F.sum("copies").alias("readings"),
        slots_filled.alias("slots_filled"),
        percent(slots_filled, F.lit(SLOTS_PER_DAY)).alias("completeness_pct"),
        F.sum(F.col("copies") - 1).alias("surplus_rows"),
        *(F.sum(name).alias(name) for name in quality_flags),
    ]
    return aggregate_timestamps_by_day(
        readings.filter(has_key()).withColumns(quality_flags),
        timestamp_aggs,
        daily_aggs,
    )


def cadence_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of more than five minutes between a machine's consecutive readings.

    A gap cannot fit within a five-minute slot, so each slot is pre-aggregated to its min and max
    timestamp. This caps the window input at 288 rows per machine and day at any sampling rate.
    """
    gap_start = F.lag("latest").over(
        Window.partitionBy("equipment_id").orderBy("gap_end")
    )

    def pair_consecutive_slots(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("equipment_id", period_start("reading_ts", READING_MINUTES))
            .agg(
                F.min("reading_ts").alias("gap_end"),
                F.max("reading_ts").alias("latest"),
            )
            .select("equipment_id", gap_start.alias("gap_start"), "gap_end")
        )

    return (
        apply_with_single_shuffle(
            readings.filter(has_key()), MACHINE_KEY, pair_consecutive_slots
        )
        .filter(
            F.col("gap_end") > F.col("gap_start") + minutes_interval(READING_MINUTES)
        )
        .withColumn("gap_min", minutes_between("gap_start", "gap_end"))
        .withColumn("missed_readings", F.ceil(F.col("gap_min") / READING_MINUTES) - 1)
    )


def cleaned_kpi_comparison(readings: DataFrame) -> DataFrame:
    """Compare daily tons and energy before and after range validation and deduplication."""
    rates = {
        "raw_tons": F.sum(finite("throughput_tph")),
        "raw_kwh": F.sum(finite("power_kw")),
        "clean_tons": F.avg(valid_or_null("throughput_tph")),
        "clean_kwh": F.avg(valid_or_null("power_kw")),
    }
    timestamp_aggs = [rate.alias(name) for name, rate in rates.items()]
    daily_aggs = [per_reading(F.sum(name)).alias(name) for name in rates]
    return aggregate_timestamps_by_day(
        readings.filter(has_key()), timestamp_aggs, daily_aggs
    ).select(
        *MACHINE_DAY_KEY,
        "raw_tons",
        "raw_kwh",
        specific_energy("raw_kwh", "raw_tons").alias("raw_kwhpt"),
        "clean_tons",
        "clean_kwh",
        specific_energy("clean_kwh", "clean_tons").alias("clean_kwhpt"),
    )


def classify_readings(readings: DataFrame, equipment: DataFrame) -> DataFrame:
    """Label each reading with the first matching ``verdict``.

    The order is missing_key, unknown_equipment, out_of_range, superseded, clean. Among valid rows
    with the same key, the most recently loaded is clean. Only potential duplicates are ranked.
    """

    def label_duplicates(df: DataFrame, scan: Scan) -> DataFrame:
        # Valid rows still have a null verdict, so they sort first.
        order_by = ["verdict", *_desc_nulls_last(["load_ts", *TIE_BREAKERS])]
        ranked = scan(df, READING_KEY, order_by, place=row_position())
        rank_verdict = F.when(F.col("place") == 1, "clean").otherwise("superseded")
        return ranked.withColumn("verdict", F.coalesce("verdict", rank_verdict)).drop(
            "place"
        )

    registered_ids = equipment.select(
        "equipment_id", F.lit(True).alias("registered")
    ).distinct()
    reject_reason = (
        F.when(~has_key(), "missing_key")
        .when(F.col("registered").isNull(), "unknown_equipment")
        .when(violates_any_rule(readings, VALID_RANGES), "out_of_range")
    )
    equipment_lookup = Lookup(registered_ids, MACHINE_KEY)

    def add_verdict(df: DataFrame, verdict: Column) -> DataFrame:
        return (
            equipment_lookup.join_onto(df, "left")
            .withColumn("verdict", verdict)
            .drop("registered")
        )

    duplicate_keys = materialize(check_duplicates(readings, READING_KEY))
    unique_readings, dup_candidates = KeyBloomFilter(duplicate_keys, READING_KEY).split(
        replace_nan_with_null(readings)
    )
    ranked = materialize_to_parquet(
        apply_per_group(
            add_verdict(dup_candidates, reject_reason), READING_KEY, label_duplicates
        )
    )
    return add_verdict(unique_readings, reject_reason.otherwise("clean")).unionByName(
        ranked
    )


def best_per_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``precedence`` (descending, nulls last).

    Spark keeps only each task's top row per key before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*_desc_nulls_last(precedence))
    ranked = rows.withColumn("_place", F.row_number().over(window))
    return ranked.filter(F.col("_place") == 1).drop("_place")


def _desc_nulls_last(col_names: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(name) for name in col_names]


def _bitmap_count_distinct(value: Column, num_bits: int) -> Column:
    """Count distinct integers in ``0..num_bits - 1`` with a bitmap to avoid an extra shuffle."""
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), value % 64)
    words = (
        F.bit_or(F.when(F.shiftright(value, 6) == word_index, bit_mask).otherwise(0))
        for word_index in range((num_bits + 63) // 64)
    )
    return sum(F.bit_count(word).cast("long") for word in words)
