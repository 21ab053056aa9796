"""Tests for table storage, exports, SQL access and scratch directories."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orelens.scratch import CHECKPOINT_SETTING, scratch_folder
from orelens.sources.schemas import PLANT_TABLES, TELEMETRY
from orelens.sources.sql_access import QueryCache, sql_query
from orelens.sources.store import (
    Batch,
    RowCountError,
    Store,
    TableExistsError,
    TableMissingError,
)
from tests.plant import DAY, create_df, reading, write_exports

COUNT_QUERY = "SELECT count(*) FROM fact_telemetry WHERE equipment_id = ?"


@pytest.fixture
def filled(spark, store):
    store.write(
        TELEMETRY,
        create_df(spark, [reading(0, "A"), reading(1440, "B"), reading(None, "C")]),
    )
    return store


def read_equipment_ids(store, day=None):
    return sorted(row.equipment_id for row in store.read(TELEMETRY, day).collect())


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("replace", ["N"]),
        ("append", ["A", "B", "C", "N"]),
        ("replace_days", ["B", "C", "N"]),
    ],
)
def test_write_modes(spark, filled, mode, expected):
    assert (
        filled.write(TELEMETRY, create_df(spark, [reading(5, "N")]), mode).count() == 1
    )
    assert read_equipment_ids(filled) == expected


def test_fail_mode_raises_even_if_existing_table_is_empty(spark, store):
    store.write(TELEMETRY, create_df(spark, []), "fail")
    with pytest.raises(TableExistsError):
        store.write(TELEMETRY, create_df(spark, [reading(0)]), "fail")
    assert read_equipment_ids(store) == []


def test_read_filters_by_day_and_returns_no_rows_for_invalid_dates(filled):
    assert read_equipment_ids(filled, DAY) == ["A"]
    assert read_equipment_ids(filled, str(DAY + timedelta(days=1))) == ["B"]
    assert (
        read_equipment_ids(filled, "junk")
        == read_equipment_ids(filled, "")
        == read_equipment_ids(filled, "2024-02-30")
        == []
    )
    filtered_df = filled.table(TELEMETRY.name).read([DAY, None])
    assert sorted(filtered_df.select("equipment_id", "day").collect()) == [
        ("A", DAY),
        ("C", None),
    ]


def test_ensure_tables_creates_only_missing_tables(filled):
    with pytest.raises(TableMissingError):
        filled.read(PLANT_TABLES[0])
    filled.ensure_tables()
    assert [filled.read(spec).count() for spec in PLANT_TABLES] == [0, 3, 0, 0, 0, 0, 0]


def test_batch_appends_are_idempotent(spark, filled):
    for batch_id in (0, 1, 1, 0):
        filled.write(
            TELEMETRY,
            create_df(spark, [reading(5, "N")]),
            "append",
            batch=Batch("s", batch_id),
        )
    assert read_equipment_ids(filled).count("N") == 2


def test_failed_write_leaves_table_unchanged(spark, filled):
    failing_df = filled.read(TELEMETRY).withColumn(
        "area", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException, match="disk full"):
        filled.write(TELEMETRY, failing_df)
    table = filled.table(TELEMETRY.name)
    with pytest.raises(RowCountError):
        table.write(table.read().limit(1), expect_rows=3)
    assert read_equipment_ids(filled) == ["A", "B", "C"]


def test_reader_snapshot_is_isolated_from_overwrite(spark, filled):
    snapshot_df = filled.read(TELEMETRY)
    filled.write(TELEMETRY, create_df(spark, [reading(5, "N")]))
    assert snapshot_df.count() == 3
    (unused_dir,) = filled.table(TELEMETRY.name).unused_folders()
    assert all(unused_dir in file for file in snapshot_df.inputFiles())


def test_only_overwritten_partition_becomes_unreferenced(spark, filled):
    filled.write(TELEMETRY, create_df(spark, [reading(5, "N")]), "replace_days")
    (unused_dir,) = filled.table(TELEMETRY.name).unused_folders()
    assert unused_dir.endswith(f"/day={DAY}")
    assert not any(unused_dir in file for file in filled.read(TELEMETRY).inputFiles())
    with pytest.raises(ValueError, match="with a day"):
        filled.table("undated").write(spark.range(1), "replace_days")


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, filled):
    stale_table = filled.table(TELEMETRY.name)
    filled.write(TELEMETRY, create_df(spark, [reading(5, "N")]), "append")
    with pytest.raises(FileExistsError):
        stale_table.write(stale_table.read())
    assert "N" in read_equipment_ids(filled)


def test_append_allows_new_columns_but_rejects_type_changes(spark, filled):
    df = create_df(spark, [reading(5, "N")])
    filled.write(TELEMETRY, df.withColumn("gateway", F.lit("gw1")), "append")
    gateways = dict(
        filled.read_all_columns(TELEMETRY).select("equipment_id", "gateway").collect()
    )
    assert gateways == {"A": None, "B": None, "C": None, "N": "gw1"}
    with pytest.raises(TypeError, match="status"):
        filled.write(TELEMETRY, df.withColumn("status", F.lit("on")), "append")


def test_append_preserves_rows_from_existing_export(spark, tmp_path):
    store = Store(spark, write_exports(tmp_path, {TELEMETRY: [reading(0, "A")]}))
    store.ensure_tables()
    store.write(TELEMETRY, create_df(spark, [reading(5, "N")]), "append")
    assert read_equipment_ids(store) == ["A", "N"]


def test_parameter_binding_prevents_sql_injection(spark, filled):
    def count(sql, parameters):
        return sql_query(spark, filled.location, sql, parameters).first()[0]

    assert (
        count(COUNT_QUERY, ("A",))
        == count(COUNT_QUERY.replace("?", ":id"), {"id": "A"})
        == 1
    )
    # Synthetic SQL injection payload.
    assert count(COUNT_QUERY, ["x' OR '1'='1"]) == 0


def test_query_cache_reuses_result_until_table_changes(spark, filled):
    cache = QueryCache(spark, filled.location)
    cached_df = cache.ask(COUNT_QUERY, ["A"])
    assert cache.ask(COUNT_QUERY, ["Z"]).first()[0] == 0
    assert cache.ask(COUNT_QUERY, ("A",)) is cached_df
    assert cached_df.inputFiles() == []

    Store(spark, filled.location).write(
        TELEMETRY, create_df(spark, [reading(5)]), "append"
    )
    assert cache.ask(COUNT_QUERY, ["A"]).first()[0] == 2


def test_query_cache_evicts_least_recently_used_result(spark, filled):
    cache = QueryCache(spark, filled.location, max_answers=2)
    result_a = cache.ask(COUNT_QUERY, ["A"])
    result_b = cache.ask(COUNT_QUERY, ["B"])
    cache.ask(COUNT_QUERY, ["A"])
    cache.ask(COUNT_QUERY, ["C"])
    assert cache.ask(COUNT_QUERY, ["A"]) is result_a
    assert cache.ask(COUNT_QUERY, ["B"]) is not result_b


def test_scratch_folder_requires_shared_directory_except_in_local_mode(spark):
    def get_scratch_folder(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        session = SimpleNamespace(sparkContext=context, conf=conf)
        session._jvm, session._jsc = spark._jvm, spark._jsc
        return scratch_folder(session, "job")

    assert get_scratch_folder("yarn", {CHECKPOINT_SETTING: "/shared/"}).startswith(
        "file:/shared/job-"
    )
    assert Path(
        get_scratch_folder("local[2]", {}).removeprefix("file:")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_folder("yarn", {})
