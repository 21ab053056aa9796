"""Lookup tables deduplicated to one row per join key to prevent join fan-out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orelens.functions.numbers import finite

_ASSAY_VALUES = ("ore_grade_pct", "moisture_pct", "bond_work_index_kwhpt")


def deduplicate_equipment(equipment: DataFrame) -> DataFrame:
    """Return one row per machine, taking the minimum area and the maximum nameplate capacity."""
    return (
        equipment.filter(F.col("equipment_id").isNotNull())
        .groupBy("equipment_id")
        .agg(F.min("area").alias("area"), F.max("nameplate_tph").alias("nameplate_tph"))
    )


def strictest_targets(benchmarks: DataFrame) -> DataFrame:
    return benchmarks.groupBy("equipment_id").agg(
        F.max(finite("target_utilization_pct")).alias("target_utilization_pct"),
        F.max(finite("min_throughput_tph")).alias("min_throughput_tph"),
        F.min(finite("max_specific_energy_kwhpt")).alias("max_specific_energy_kwhpt"),
    )


def daily_assays(assays: DataFrame) -> DataFrame:
    mean_exprs = (F.avg(finite(name)).alias(name) for name in _ASSAY_VALUES)
    return assays.groupBy(F.col("assay_date").alias("day")).agg(*mean_exprs)


def daily_prices(prices: DataFrame) -> DataFrame:
    mean_price = F.avg(finite("usd_per_mwh")).alias("usd_per_mwh")
    return prices.groupBy(F.col("price_date").alias("day")).agg(mean_price).dropna()


def join_daily(df: DataFrame, daily_lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join a daily lookup table. With one row per day, it is small enough to broadcast."""
    return df.join(F.broadcast(daily_lookup), "day", how)


def join_latest_price(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the last known price on or before each row's day, and its ``price_date``.

    Prices are forward-filled, which turns the as-of join into an equi-join with at most one row
    per calendar day. For days after the last price, the join key is capped at that price's date.
    """
    prices_by_day = daily_prices(prices)
    valid_to = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"
    )
    filled_prices = prices_by_day.withColumn("last_valid", valid_to).select(
        F.explode(F.sequence("day", "last_valid")).alias("priced_day"),
        F.col("day").alias("price_date"),
        "usd_per_mwh",
    )
    lookup_day = F.least("day", prices_by_day.agg(F.max("day")).scalar())
    return (
        df.withColumn("priced_day", lookup_day)
        .join(F.broadcast(filled_prices), "priced_day", "left")
        .drop("priced_day")
    )
