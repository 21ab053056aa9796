"""Predefined SQL queries against the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.sources.sql_access import sql_query

# In Spark SQL, 5.0 / 60.0 is a decimal with scale 6. The D suffix makes each literal a double.
DAILY_TONS = """
    SELECT day,
           count(*) AS readings,
           sum(throughput_tph) FILTER (WHERE abs(throughput_tph) < double('Infinity'))
               * (5D / 60D) AS total_tons
    FROM fact_telemetry
    WHERE day IS NOT NULL
    GROUP BY day
"""

_AREA_POWER = """
    SELECT area, count(*) AS readings, avg(power_kw) AS avg_power_kw
    FROM fact_telemetry
    WHERE status = {} AND power_kw BETWEEN {} AND 5000 AND area <> {}
    GROUP BY area
"""
AREA_POWER_NAMED = _AREA_POWER.format(":status", ":least_kw", ":except_area")
AREA_POWER_POSITIONAL = _AREA_POWER.format("?", "?", "?")


def area_power_parameterized(
    spark: SparkSession,
    location: str,
    status: int = 1,
    least_kw: float = 500.0,
    except_area: str = "x' OR '1'='1",
) -> DataFrame:
    """Query mean power per area, once with named and once with positional parameters.

    Both results must match. The default ``except_area`` is a SQL injection payload that would
    select every row if it were interpolated instead of bound.
    """
    params = {"status": status, "least_kw": least_kw, "except_area": except_area}
    named_df = sql_query(spark, location, AREA_POWER_NAMED, params)
    positional_df = sql_query(
        spark, location, AREA_POWER_POSITIONAL, list(params.values())
    )
    return named_df.select(F.lit("named").alias("binding"), "*").union(
        positional_df.select(F.lit("positional"), "*")
    )
