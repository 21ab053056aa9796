"""Tests that readings are shuffled only when necessary, and at most once."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from orelens.functions.measures import READING_KEY
from orelens.operators import anomalies, integrity, outages, quality, runs, series, skew
from orelens.plans import upkeep
from orelens.sources.schemas import DOWNTIME, EQUIPMENT, TELEMETRY
from orelens.sources.store import Batch, with_day
from orelens.sources.updates import not_yet_stored
from tests.compare import assert_same_rows, get_query_plan
from tests.plant import (
    timestamp_at,
    make_downtime_event,
    create_df,
    reading,
    registered,
)

TIME_ORDERED_QUERIES = [
    series.rolling_hour_energy,
    quality.quality_scorecard,
    quality.cleaned_kpi_comparison,
    series.time_weighted_totals,
    runs.status_runs,
    runs.stuck_sensors,
]


@pytest.fixture
def joined_rows(monkeypatch, configure):
    """Prevent broadcast joins and record the input row count of each lookup join."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1b"})
    counts = []
    original_join_onto = skew.Lookup.join_onto

    def spy_join_onto(lookup, rows, *args):
        counts.append(rows.count())
        return original_join_onto(lookup, rows, *args)

    monkeypatch.setattr(skew.Lookup, "join_onto", spy_join_onto)
    return counts


@pytest.fixture
def windowed_rows(monkeypatch):
    """Record the input row count of each grouped window operation."""
    counts = []

    def spy_find_large_groups(rows, keys):
        counts.append(rows.count())
        return skew.find_large_groups(rows, keys)

    monkeypatch.setattr(
        "orelens.operators.ordered.find_large_groups", spy_find_large_groups
    )
    return counts


@pytest.fixture
def written_plans(monkeypatch):
    """Record the query plan of each Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans[path] = get_query_plan(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "_MAX_SIEVE_WORDS", words)
    df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    unmatched_df, candidates_df = skew.KeyBloomFilter(
        df.filter("id % 10 = 0"), ["key"]
    ).split(df)
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert_same_rows(unmatched_df.union(candidates_df), df)


def test_only_candidate_anomalies_are_joined_to_baselines(spark, joined_rows):
    readings = [reading(n, temperature_c=40.0 + n % 2) for n in range(500)]
    readings.append(reading(500, temperature_c=90.0))
    anomalies_df = anomalies.detect_rolling_zscore_anomalies(create_df(spark, readings))
    assert_same_rows(
        anomalies_df.select("reading_ts", "baseline_rows"), [(timestamp_at(500), 500)]
    )
    assert max(joined_rows) < 50


def test_new_readings_are_deduplicated_and_appended_with_one_shuffle(
    spark, store, written_plans
):
    seen_table = store.table("seen")
    for batch_id, (minutes, new_minutes) in enumerate(
        [((0, 0, 5), (0, 5)), ((5, 10, 1440), (10, 1440))]
    ):
        draft = not_yet_stored(
            seen_table, with_day(create_df(spark, [*map(reading, minutes)]), TELEMETRY)
        )
        assert_same_rows(
            draft.rows.select("reading_ts"),
            [(timestamp_at(minute),) for minute in new_minutes],
        )
        assert store.table("seen").version.number == batch_id
        for _ in range(2):
            seen_table.append_draft(draft, Batch("arrivals", batch_id))
    assert store.table("seen").read().count() == 4
    assert [plan.count("Exchange") for plan in written_plans.values()] == [1, 1]


def test_new_readings_with_hot_key_are_deduplicated(spark, store, as_if_huge):
    readings = with_day(create_df(spark, [reading(0)] * 200 + [reading(5)]), TELEMETRY)
    assert_same_rows(
        not_yet_stored(store.table("seen"), readings).rows, readings.distinct()
    )


def test_readings_far_from_downtime_are_filtered_before_windowing(spark, windowed_rows):
    readings = create_df(
        spark,
        [*(reading(5 * n) for n in range(1000)), reading(0, "B"), reading(9, "B")],
    )
    events = create_df(
        spark,
        [make_downtime_event(1435, 1505), make_downtime_event(-1e7, 4e9, "B")],
        DOWNTIME,
    )
    assert_same_rows(
        outages.running_during_downtime(readings, events).drop("start_ts", "end_ts"),
        [
            ("A", 14, timestamp_at(1435), timestamp_at(1500)),
            ("B", 2, timestamp_at(0), timestamp_at(9)),
        ],
    )
    assert max(windowed_rows) < 200


def test_mark_duplicates_skips_join_for_unique_readings(spark, joined_rows):
    unique_rows = [*map(reading, range(1, 500))]
    duplicates = [reading(0), reading(None, None)] * 2
    marked_df = integrity.mark_duplicates(
        create_df(spark, unique_rows + duplicates), READING_KEY
    )
    assert_same_rows(
        marked_df,
        [(*row.values(), row in duplicates) for row in unique_rows + duplicates],
    )
    assert max(joined_rows) < 50


def test_keyed_table_is_built_with_one_shuffle(spark, store, written_plans):
    readings = create_df(
        spark, [reading(0, tph=1.0), reading(0, tph=2.0), reading(1440)]
    )
    upkeep.merge_readings(store, readings, "initial")
    assert_same_rows(
        upkeep.read_merged(store, "initial").select("throughput_tph"), [(2,), (120,)]
    )
    (plan,) = (
        plan for path, plan in written_plans.items() if upkeep.KEYED_TABLE in path
    )
    assert plan.count("Exchange") == 1


def test_only_readings_with_duplicate_keys_are_ranked(spark, windowed_rows):
    readings = [*map(reading, range(500)), reading(0, tph=1.0), reading(1, tph=-1.0)]
    readings += [reading(500, tph=-1.0), reading(None), reading(0, "Z")]
    equipment = create_df(spark, [registered()], EQUIPMENT)
    classified_df = quality.classify_readings(create_df(spark, readings), equipment)
    rejected_counts = {
        "superseded": 1,
        "out_of_range": 2,
        "missing_key": 1,
        "unknown_equipment": 1,
    }
    assert dict(classified_df.groupBy("verdict").count().collect()) == {
        "clean": 500,
        **rejected_counts,
    }
    assert max(windowed_rows) < 50


@pytest.mark.parametrize("operator", TIME_ORDERED_QUERIES)
def test_high_frequency_readings_are_merged_in_small_partitions(
    spark, configure, written_plans, operator
):
    readings = create_df(
        spark, [reading(n % 1900 / 4, tph=float(n % 7)) for n in range(2000)]
    )
    expected = operator(readings).toArrow()
    configure({skew.MAX_GROUP_ROWS_SETTING: "1000", skew.TASK_ROWS_SETTING: "100"})
    configure({"spark.sql.shuffle.partitions": "2"})
    result = operator(readings)
    plans = "".join([get_query_plan(result), *written_plans.values()])
    assert set(
        re.findall(r"hashpartitioning\([^)]*reading_ts[^)]*, (\d+)\)", plans)
    ) == {"20"}
    assert_same_rows(result, expected)


@pytest.mark.parametrize("operator", TIME_ORDERED_QUERIES)
def test_skew_handling_preserves_results_with_repeated_timestamps(
    spark, configure, operator
):
    readings = create_df(
        spark, [reading(min(n, 100), tph=float(n % 7)) for n in range(300)]
    )
    expected = operator(readings).toArrow()
    configure({skew.MAX_GROUP_ROWS_SETTING: "50", skew.TASK_ROWS_SETTING: "50"})
    assert_same_rows(operator(readings), expected)


def test_baseline_join_avoids_sort_when_too_large_to_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1b"})
    readings = [reading(n, temperature_c=40.0 + n % 2) for n in range(50)]
    anomalies_df = anomalies.detect_zscore_anomalies(
        create_df(spark, [*readings, reading(50, temperature_c=90.0)])
    )
    assert "Sort" not in get_query_plan(anomalies_df)
    assert_same_rows(
        anomalies_df.select("reading_ts", "sensor"),
        [(timestamp_at(50), "temperature_c")],
    )
