"""End-to-end tests from CSV input to stored tables and reports, using hand-computed values."""

from datetime import date
from pathlib import Path

import pytest

from orelens import cli
from orelens.plans import load
from orelens.queries.downtime import downtime_summary
from orelens.queries.kpis import daily_kpis
from orelens.queries.series import dashboard_timeseries, fetch_timeseries
from orelens.sources.schemas import AUDIT_LOG, DOWNTIME, TELEMETRY
from orelens.sources.store import Store
from tests.compare import assert_same_rows
from tests.plant import write_files

DAY = date(2024, 5, 6)
HEADER = "timestamp,equipment_id,area,throughput_tph,power_kw,temperature_c,pressure_kpa,status\n"
SMALL_FILES = {
    "equipment_metadata.csv": "equipment_id,area,commissioned_date,nameplate_tph\n"
    "JC-1,Crushing,2019-06-01,500\n",
    "downtime_events.csv": "equipment_id,start_ts,end_ts,duration_min,reason\n"
    "JC-1,2024-05-06T23:50:00,2024-05-07T00:20:00,30.0,Liner change\n",
    "lab_assays.csv": "date,ore_grade_pct,moisture_pct,bond_work_index_kwhpt\n"
    "2024-05-06,0.6,0.07,15\n",
    "power_prices.csv": "date,usd_per_mwh\n2024-05-06,61.5\n",
    "benchmarks.csv": "equipment_id,max_specific_energy_kwhpt,min_throughput_tph\nJC-1,12,250\n",
}
INVALID_TELEMETRY_CSV = HEADER + (
    "2024-05-06T00:00:00,JC-1,Crushing,366,1440,45,210,1\n"
    "2024-05-06T00:05:00,JC-1,Crushing,-12,1440,45,210,1\n"
    "2024-05-06T00:00:00,JC-1,Crushing,366,1440,45,210,1\n"
)
STEADY_TELEMETRY_CSV = HEADER + "".join(
    f"2024-05-06T23:{minute:02}:00-05:00,JC-1,Crushing,300,1200,45,210,1\n"
    for minute in range(12)
)
EXPECTED_FINDINGS = [
    ("fact_telemetry", "2024-05-06 00:00:00|JC-1", "duplicate_key", "FAIL", "HIGH"),
    ("fact_telemetry", "2024-05-06 00:05:00|JC-1", "out_of_range", "FAIL", "MEDIUM"),
]
EXPECTED_ROW_COUNTS = {
    "dim_equipment": 1,
    "fact_telemetry": 3,
    "fact_downtime": 1,
    "fact_lab_assays": 1,
    "fact_power_price": 1,
    "benchmarks": 1,
    "data_quality": 2,
}


@pytest.fixture
def inbox(tmp_path):
    return write_files(
        tmp_path / "inbox", {**SMALL_FILES, "telemetry.csv": INVALID_TELEMETRY_CSV}
    )


def read_audit_log(store):
    return store.read(AUDIT_LOG).drop("dq_id", "created_ts")


def test_invalid_readings_are_audited_but_still_stored_and_counted(spark, inbox, store):
    assert (
        dict(load.load_all(spark, inbox, store.location).collect())
        == EXPECTED_ROW_COUNTS
    )
    assert_same_rows(read_audit_log(store), EXPECTED_FINDINGS)
    kpis = daily_kpis(spark, store.location, DAY)
    assert_same_rows(kpis, [(DAY, "JC-1", 100, 60, 360, 6, 240, False, True)])


def test_reload_overwrites_data_and_appends_to_audit_log(spark, inbox, store):
    load.load_all(spark, inbox, store.location)
    counts = dict(load.load_all(spark, inbox, store.location).collect())
    assert counts == EXPECTED_ROW_COUNTS | {"data_quality": 4}
    assert sorted(row.dq_id for row in store.read(AUDIT_LOG).collect()) == [1, 2, 3, 4]


def test_one_minute_readings_count_as_five_minute_intervals(spark, tmp_path, store):
    inbox = write_files(
        tmp_path / "inbox", {**SMALL_FILES, "telemetry.csv": STEADY_TELEMETRY_CSV}
    )
    kpis = load.load_to_daily_kpis(spark, inbox, store.location, DAY)
    assert_same_rows(kpis, [(DAY, "JC-1", 100, 300, 1200, 4, 300, True, True)])
    assert_same_rows(downtime_summary(spark, store.location), [(DAY, "JC-1", 1, 30)])

    series = fetch_timeseries(spark, store.location, DAY, "JC-1").collect()
    assert [row.reading_ts.minute for row in series] == list(range(12))
    assert {row[-3:] for row in series} == {(25, 100, 4)}
    dashboard_df = dashboard_timeseries(spark, store.location, DAY, "JC-1").orderBy(
        "reading_ts"
    )
    assert [row.roll_kwhpt for row in dashboard_df.collect()] == [None, None, *[4] * 10]


def test_missing_input_raises_before_any_write(spark, tmp_path, store):
    inbox = write_files(
        tmp_path / "inbox",
        {"telemetry.csv": INVALID_TELEMETRY_CSV, "benchmarks.csv": ""},
    )
    with pytest.raises(load.MissingInputError, match="lab_assays.csv.*benchmarks.csv"):
        load.load_all(spark, inbox, store.location)
    with pytest.raises(load.MissingInputError, match="does not exist"):
        load.load_all(spark, str(tmp_path / "nowhere"), store.location)
    assert not Path(store.location).exists()

    counts = dict(
        load.load_all(spark, inbox, store.location, allow_missing=True).collect()
    )
    assert counts == dict.fromkeys(EXPECTED_ROW_COUNTS, 0) | {
        "fact_telemetry": 3,
        "data_quality": 2,
    }


@pytest.mark.parametrize(
    "failing", [TELEMETRY, DOWNTIME, AUDIT_LOG], ids=lambda spec: spec.name
)
def test_resumed_load_matches_uninterrupted_load(
    spark, inbox, store, monkeypatch, failing
):
    original_write = Store.write

    def write_or_fail(self, spec, *args, **kwargs):
        if spec is failing:
            raise OSError("the cluster went away")
        return original_write(self, spec, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="went away"):
        patched.setattr(Store, "write", write_or_fail)
        load.load_all(spark, inbox, store.location)
    assert load.get_unfinished_load_id(spark, store.location)

    assert (
        dict(load.resume_load(spark, store.location).collect()) == EXPECTED_ROW_COUNTS
    )
    assert load.get_unfinished_load_id(spark, store.location) is None
    assert_same_rows(read_audit_log(store), EXPECTED_FINDINGS)


def test_cli_loads_data_and_runs_queries(spark, inbox, store, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily-kpis", store.location], spark)
    assert "there is no table" in capsys.readouterr().err

    cli.main(["load-all", inbox, store.location], spark)
    cli.main(
        ["equipment-kpis", store.location, "--day", str(DAY), "--machines", "JC-1"],
        spark,
    )
    assert "|2024-05-06|JC-1" in capsys.readouterr().out

    query_args = [
        "SELECT * FROM fact_telemetry WHERE throughput_tph < ?",
        "--parameters",
        "[0]",
    ]
    cli.main(
        ["sql-query", store.location, *query_args, "--save", str(tmp_path / "saved")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "saved")).first().throughput_tph == -12
