"""Test that larger inputs increase the number of tasks while task size stays bounded."""

import pytest
from pyspark.sql import functions as F

from orelens.operators import ordered, quality, runs, series
from orelens.operators.skew import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from tests.compare import assert_same_rows
from tests.plant import create_df, reading

TIME_SERIES_QUERIES = [
    quality.cadence_gaps,
    runs.status_runs,
    series.rolling_hour_energy,
    series.resample_five_minutes,
    quality.quality_scorecard,
    series.time_weighted_totals,
]


@pytest.fixture(scope="module")
def fleet(spark):
    return create_df(
        spark, [reading(10 * n, f"M{m}") for m in range(200) for n in range(10)]
    )


@pytest.mark.parametrize("operator", TIME_SERIES_QUERIES)
def test_limits_machines_per_task_regardless_of_shuffle_partitions(
    fleet, configure, operator
):
    expected = operator(fleet).toArrow()
    configure({TASK_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "2"})
    configure({MAX_GROUP_ROWS_SETTING: "1000"})
    result = operator(fleet).withColumn("task", F.spark_partition_id()).toArrow()
    assert result.to_pandas().groupby("task").equipment_id.nunique().max() <= 20
    assert_same_rows(result.drop_columns("task"), expected)


def test_splits_large_group_across_partitions(spark, as_if_huge, configure):
    configure({TASK_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "2"})
    skewed_df = spark.range(2000).selectExpr("'busy' AS key", "id AS step")

    def add_row_number(df, scan):
        return scan(df, ["key"], ["step"], place=ordered.row_position())

    numbered_df = ordered.apply_per_group(
        skewed_df, ["key"], add_row_number
    ).withColumn("task", F.spark_partition_id())
    result = numbered_df.toPandas()
    assert result.sort_values("step").place.tolist() == list(range(1, 2001))
    assert result.task.value_counts().max() <= 200
