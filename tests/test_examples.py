"""Small examples that specify the edge-case behavior of operators and queries."""

import math

import pytest

from orelens.operators import cascades, integrity, kpis, series
from orelens.queries import workings
from orelens.queries.downtime import downtime_summary
from orelens.queries.kpis import daily_kpis, equipment_kpis, list_equipment
from orelens.queries.series import fetch_timeseries
from orelens.sources.schemas import BENCHMARKS, DOWNTIME, EQUIPMENT
from tests.compare import assert_same_rows
from tests.plant import (
    DAY,
    timestamp_at,
    make_benchmark,
    make_downtime_event,
    create_df,
    reading,
    registered,
)


def collect_by_machine(df, column):
    return {row.equipment_id: row[column] for row in df.collect()}


def test_detects_duplicate_keys_with_arbitrary_schema(spark):
    rows = [
        ("x", 1, 10),
        ("x", 1, 11),
        ("x", 1, 12),
        ("x", 2, 13),
        (None, 1, 14),
        (None, 1, 15),
    ]
    df = spark.createDataFrame(
        [*rows, ("", 1, 16)], "`site.id` string, count int, v int"
    )
    keys = ["site.id", "count"]
    assert_same_rows(integrity.check_duplicates(df, keys), [("x", 1), (None, 1)])
    marked_rows = integrity.mark_duplicates(df, keys).collect()
    assert sorted(row.v for row in marked_rows if row.is_duplicate is False) == [13, 16]


def test_detects_range_violations_with_arbitrary_schema(spark):
    rows = [(0, 1.0), (50, None), (None, math.nan), (-1, 0.5), (51, math.inf)]
    df = spark.createDataFrame(rows, "level int, share double")
    violations_df = integrity.check_ranges(
        df, {"level": (0, 50), "share": (0.0, 1.0), "gone": (0, 1)}
    )
    expected = [
        (-1, 0.5, "level", 0, 50),
        (51, math.inf, "level", 0, 50),
        (51, math.inf, "share", 0, 1),
    ]
    assert_same_rows(violations_df, expected)
    for rules in ({}, {"gone": (0, 1)}, {"level": (-math.inf, 99)}):
        assert_same_rows(integrity.check_ranges(df, rules), violations_df.limit(0))


def test_daily_aggregates_differ_on_nulls_and_unmatched_keys(spark):
    readings_df = create_df(
        spark, [reading(0, machine, tph=None) for machine in ("A", "B", "C", None)]
    )
    equipment_df = create_df(spark, [registered("A"), registered("B")], EQUIPMENT)
    benchmarks_df = create_df(
        spark,
        [make_benchmark("A"), make_benchmark("B", None), make_benchmark("C")],
        BENCHMARKS,
    )

    assert collect_by_machine(
        kpis.daily_kpis(readings_df, benchmarks_df), "total_tonnage_t"
    ) == {"A": 0, "C": 0}
    all_kpis_df = kpis.daily_kpis(readings_df, benchmarks_df, keep_unbenchmarked=True)
    assert collect_by_machine(all_kpis_df, "meets_min_throughput") == dict.fromkeys(
        "ABC", False
    )
    equipment_kpis_df = kpis.equipment_kpis(readings_df, equipment_df, benchmarks_df)
    assert collect_by_machine(equipment_kpis_df, "total_tons") == {"A": None, "B": None}
    assert collect_by_machine(
        kpis.daily_summary(readings_df), "total_tons"
    ) == dict.fromkeys([*"ABC", None])


def test_kpi_flags_use_inclusive_thresholds_and_fail_at_zero_tons(spark):
    readings = [
        reading(n, "A", 120.0, status=status)
        for n, status in enumerate([1, 0, None, 2])
    ]
    readings += [reading(0, "B", 0.0), reading(0, "C", -120.0)]
    benchmarks = [make_benchmark(machine, 120.0, 5.0) for machine in "AABC"]
    assert_same_rows(
        kpis.daily_kpis(
            create_df(spark, readings), create_df(spark, benchmarks, BENCHMARKS)
        ),
        [
            (DAY, "A", 25, 80, 400, 5, 120, True, True),
            (DAY, "B", 100, 0, 50, None, 0, False, False),
            (DAY, "C", 100, -10, 50, -5, -120, False, True),
        ],
    )


def test_fleet_averages_weight_machines_equally(spark):
    readings_df = create_df(
        spark, [reading(0, "A", 120.0, 1200.0), reading(0, "B", 600.0, 1200.0)]
    )
    equipment_df = create_df(spark, [registered("A"), registered("B")], EQUIPMENT)
    kpis_df = kpis.equipment_kpis(
        readings_df, equipment_df, create_df(spark, [], BENCHMARKS)
    )
    assert_same_rows(
        kpis.header_metrics(kpis_df), [(DAY, 2, 100, 60, 6, "100.00", "60.00", "6.00")]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_rolling_window_is_row_based_and_resets_at_midnight(spark, partitions):
    readings = [
        reading(0, kw=2040.0),
        reading(0, tph=None, kw=None),
        reading(1440, kw=240.0),
    ]
    readings += [reading(100 * n) for n in range(1, 13)]
    series_df = series.report_series(create_df(spark, readings).repartition(partitions))
    ratios = [row[-1] for row in series_df.orderBy(*series.SERIES_ORDER).collect()]
    assert ratios[:3] == [None, 17, 11]
    assert ratios[-3:] == [6, 5, 2]


def test_long_cascade_is_traced_to_root_outage(spark):
    events = [make_downtime_event(10 * n, 10 * n + 15, "AB"[n % 2]) for n in range(70)]
    events.append(make_downtime_event(705, 710, "A"))
    equipment_df = create_df(spark, [registered("A"), registered("B")], EQUIPMENT)
    cascades_df = cascades.outage_cascades(
        create_df(spark, events, DOWNTIME), equipment_df
    )
    expected = [(timestamp_at(10 * n), timestamp_at(0), n) for n in range(70)] + [
        (timestamp_at(705), timestamp_at(705), 0)
    ]
    assert_same_rows(cascades_df.select("start_ts", "root_start_ts", "depth"), expected)


@pytest.mark.parametrize("query", [daily_kpis, downtime_summary])
def test_daily_aggregates_are_sorted_and_can_be_filtered_by_day(
    spark, awkward_plant, query
):
    all_days_df = query(spark, awkward_plant)
    keys = [(row.day, row.equipment_id) for row in all_days_df.collect()]
    assert keys == sorted(keys)
    assert_same_rows(
        query(spark, awkward_plant, str(DAY)),
        all_days_df.filter(all_days_df.day == DAY),
    )
    assert_same_rows(query(spark, awkward_plant, "junk"), all_days_df.limit(0))


def test_empty_selection_preserves_schema(spark, awkward_plant):
    kpis_df = equipment_kpis(spark, awkward_plant, DAY, ["B", "a"])
    assert {row.equipment_id for row in kpis_df.collect()} == {"B"}
    assert_same_rows(equipment_kpis(spark, awkward_plant, DAY, []), kpis_df.limit(0))
    series_df = fetch_timeseries(spark, awkward_plant, DAY, "B")
    assert_same_rows(
        fetch_timeseries(spark, awkward_plant, DAY, "Z"), series_df.limit(0)
    )
    assert_same_rows(
        fetch_timeseries(spark, awkward_plant, machine="Z"), series_df.limit(0)
    )


def test_readings_can_be_filtered_by_machine(spark, awkward_plant):
    multi_machine_df = workings.readings_of_machines(
        spark, awkward_plant, ["", "a", "Z"]
    )
    assert set(collect_by_machine(multi_machine_df, "area")) == {"", "a"}
    single_machine_df = workings.readings_of_machine(spark, awkward_plant, machine="A ")
    assert set(collect_by_machine(single_machine_df, "area")) == {"A "}


@pytest.mark.parametrize(
    "query", [list_equipment, workings.targets_by_machine, workings.downtime_log]
)
def test_lists_are_sorted_by_code_point_with_nulls_first(spark, awkward_plant, query):
    ids = [row.equipment_id for row in query(spark, awkward_plant).collect()]
    assert ids == sorted(ids, key=lambda machine: (machine is not None, machine or ""))
