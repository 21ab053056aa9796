"""Tests that window functions and joins return the same rows with and without skew handling."""

import random

import pytest
from pyspark.sql import functions as F

from orelens.operators import ordered
from orelens.operators.selection import filter_registered
from orelens.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    find_large_groups,
    join_lookup,
)
from tests.compare import assert_same_rows, get_query_plan

GROUP_SIZES = {"busy": 400, None: 90, "modest": 41, "quiet": 5, "single": 1}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    values = [None, None, None, -4, 1, 7]
    return {
        key: [rng.choice(values) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        (key, *indexed)
        for key, values in groups.items()
        for indexed in enumerate(values)
    ]
    random.Random(4).shuffle(records)
    return spark.createDataFrame(records, "key string, step int, value bigint")


def scan_everything(rows, scan):
    return scan(
        rows,
        ["key"],
        ["step"],
        previous=ordered.lag("value"),
        following=ordered.lead("value"),
        trailing=ordered.rolling(F.sum("value"), 50),
        position=ordered.row_position(),
        running=ordered.running_sum("value"),
        least=ordered.running_min("value"),
        greatest_before=ordered.max_before("value"),
        overall=ordered.group_sum("value"),
    )


def reference_ordered_scan(groups):
    def agg_non_null(agg_func, values):
        non_null = [value for value in values if value is not None]
        return agg_func(non_null) if non_null else None

    return [
        (
            key,
            step,
            value,
            values[step - 1] if step else None,
            values[step + 1] if step + 1 < len(values) else None,
            agg_non_null(sum, values[max(step - 49, 0) : step + 1]),
            step + 1,
            agg_non_null(sum, values[: step + 1]),
            agg_non_null(min, values[: step + 1]),
            agg_non_null(max, values[:step]),
            agg_non_null(sum, values),
        )
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]


@pytest.mark.parametrize("limit", [1, 40, 100, 1000])
def test_scans_match_reference_for_any_group_size_limit(rows, groups, configure, limit):
    configure({MAX_GROUP_ROWS_SETTING: str(limit)})
    assert_same_rows(
        ordered.apply_per_group(rows, ["key"], scan_everything),
        reference_ordered_scan(groups),
    )


def test_duplicate_rows_span_partitions_with_unique_row_numbers(spark, as_if_huge):
    duplicates_df = spark.range(0, 2000, 1, 16).selectExpr(
        "'same' AS key", "id DIV 2000 AS step"
    )

    def add_row_number(rows, scan):
        return scan(rows, ["key"], ["step"], place=ordered.row_position())

    numbered_df = ordered.apply_per_group(
        duplicates_df, ["key"], add_row_number
    ).withColumn("task", F.spark_partition_id())
    result = numbered_df.toPandas()
    assert sorted(result.place) == list(range(1, 2001))
    assert result.task.value_counts().max() <= 500


def test_only_groups_above_the_limit_are_large(rows, as_if_huge):
    regular_df, large_df = find_large_groups(rows, ["key"]).split(rows)
    assert {row.key for row in large_df.collect()} == {"busy", None, "modest"}
    assert {row.key for row in regular_df.collect()} == {"quiet", "single"}


def test_large_group_is_detected_from_estimated_sizes(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    _, large_df = find_large_groups(df, ["key"]).split(df)
    assert large_df.distinct().collect() == [(-1,)]


def test_many_large_groups_are_split_without_broadcast(spark, configure):
    configure(
        {MAX_GROUP_ROWS_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": "1KB"}
    )
    df = spark.range(75_002).selectExpr("id DIV 3 AS key")
    regular_df, large_df = find_large_groups(df, ["key"]).split(df)
    assert (regular_df.count(), large_df.distinct().count()) == (2, 25_000)
    assert "Broadcast" not in get_query_plan(large_df)


def test_shuffled_equipment_join_spreads_hot_key_across_partitions(
    spark, as_if_huge, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    id_expr = "if(id % 3 = 0, 'busy', nullif(string(id % 300), '1')) AS equipment_id"
    readings = spark.range(0, 3_000, 1, 16).selectExpr(id_expr)
    equipment = spark.createDataFrame(
        [("busy",), ("busy",), ("2",), (None,)], "equipment_id string"
    )
    result = (
        filter_registered(readings, equipment)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert result.equipment_id.value_counts(dropna=False).to_dict() == {
        "busy": 1_000,
        "2": 10,
    }
    assert result.task.value_counts().max() < 500


@pytest.mark.parametrize("threshold", ["10MB", "100b", "-1"])
def test_lookup_is_broadcast_only_within_threshold(spark, rows, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    lookup_df = spark.createDataFrame([("busy", "x" * 200)], "key string, note string")
    plan = get_query_plan(join_lookup(rows, lookup_df, ["key"], "left"))
    assert ("BroadcastHashJoin" in plan) == (threshold == "10MB")


def test_shuffled_lookup_join_preserves_rows_and_matches_null_keys(
    spark, rows, as_if_huge
):
    notes = {"busy": "b", None: "n", "quiet": "q", "absent": "a"}
    lookup_df = spark.createDataFrame(list(notes.items()), "key string, note string")
    expected = [(*row, notes.get(row.key)) for row in rows.collect()]
    assert_same_rows(join_lookup(rows, lookup_df, ["key"], "left"), expected)
