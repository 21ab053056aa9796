"""Synthetic plant data and helpers for the tests."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orelens.functions.measures import SENSORS, VALID_RANGES
from orelens.sources.schemas import (
    ASSAYS,
    AUDIT_LOG,
    BENCHMARKS,
    DOWNTIME,
    EQUIPMENT,
    PLANT_TABLES,
    PRICES,
    RESENDS,
    TELEMETRY,
    TableSpec,
)

# Daylight saving time starts the day after this date in the test time zone.
START = datetime(2024, 3, 9)
DAY = START.date()

Rows = Sequence[Mapping]


def timestamp_at(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def reading(minute: float | None, machine="A", tph=120.0, kw=600.0, **others) -> dict:
    return {
        "reading_ts": None if minute is None else timestamp_at(minute),
        "equipment_id": machine,
        "area": "Crushing",
        "throughput_tph": tph,
        "power_kw": kw,
        "temperature_c": 40.0,
        "pressure_kpa": 200.0,
        "status": 1,
        "load_ts": timestamp_at((minute or 0) + 10),
        **others,
    }


def make_downtime_event(
    start_minute: float, end_minute: float, machine="A", **others
) -> dict:
    return {
        "equipment_id": machine,
        "start_ts": timestamp_at(start_minute),
        "end_ts": timestamp_at(end_minute),
        "duration_min": float(end_minute - start_minute),
        "reason": "Maintenance",
        "load_ts": timestamp_at(end_minute + 10),
        **others,
    }


def make_benchmark(
    machine="A", min_tph=100.0, max_kwhpt=15.0, utilization=92.0
) -> dict:
    return dict(
        zip(BENCHMARKS.columns, (machine, utilization, max_kwhpt, min_tph), strict=True)
    )


def registered(machine="A", area="Crushing", nameplate=450) -> dict:
    return {"equipment_id": machine, "area": area, "nameplate_tph": nameplate}


def create_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def create_df(
    spark: SparkSession, rows: Rows, spec: TableSpec = TELEMETRY
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.schema)


def write_exports(directory: Path, tables: Mapping[TableSpec, Rows]) -> str:
    """Write every table as a Parquet export, empty unless rows are given."""
    directory.mkdir(parents=True, exist_ok=True)
    for spec in (*PLANT_TABLES, RESENDS):
        pq.write_table(
            create_arrow_table(spec, tables.get(spec, [])),
            directory / f"{spec.export_name}.parquet",
        )
    return str(directory)


def read_export(directory: str, spec: TableSpec = TELEMETRY) -> pd.DataFrame:
    return pd.read_parquet(f"{directory}/{spec.export_name}.parquet")


def read_running_telemetry(directory: str, *valid_sensors: str) -> pd.DataFrame:
    """Return readings with running status, a non-null equipment ID and the given sensors in range."""
    pdf = read_export(directory).query("status == 1").dropna(subset="equipment_id")
    for sensor in valid_sensors:
        pdf = pdf[pdf[sensor].between(*VALID_RANGES[sensor])]
    return pdf


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def generate_edge_case_tables(seed: int) -> dict[TableSpec, Rows]:
    """Generate four days of data with frequent ties, nulls, malformed IDs and boundary values.

    Rates are multiples of three, so summing them and dividing by 12 are exact in any order.
    """
    rng = random.Random(seed)
    choice = rng.choice
    machines = ["A", "B", "C", "D", "E", "a", "A ", "", "null", "é|x", None]
    null_or_non_finite = [None, math.nan, math.inf, -math.inf]

    def corrupt_fields(row: dict, probability: float, **candidates: list) -> dict:
        overrides = {
            name: choice(values)
            for name, values in candidates.items()
            if rng.random() < probability
        }
        return row | overrides

    def generate_reading(minute: float, machine: str | None) -> dict:
        tph = choice([0.0, 0.0, 60.0, 117.0, 120.0, 123.0])
        temperature_shift = 3 if 1500 < minute < 2400 else 0
        row = reading(
            minute,
            machine,
            tph,
            300 + 3 * tph + 3 * rng.randint(0, 9),
            temperature_c=rng.gauss(40 + temperature_shift, 1),
            pressure_kpa=222.0 if 3000 < minute < 3300 else round(rng.gauss(200, 2), 1),
            status=int(minute % 200 < 160),
            load_ts=timestamp_at(
                minute + choice([10, 10, 120, 121, 3000, -2000, -15000])
            ),
        )
        if minute > 5700 and machine == "A":
            row |= {"temperature_c": 110.0, "load_ts": timestamp_at(9000)}
        sensor_edge_cases = dict.fromkeys(
            SENSORS, [*null_or_non_finite, -120.0, 0.0, -0.0, 120.0, 6000.0]
        )
        attribute_edge_cases = {
            "reading_ts": [None],
            "area": [None, "", "Mill"],
            "status": [None, 0, 2],
        }
        return corrupt_fields(row, 0.03, **attribute_edge_cases, **sensor_edge_cases)

    def generate_downtime_event(machine: str | None) -> dict:
        start = choice([0, 1380, 1440, 2800]) + 5 * rng.randint(0, 40)
        duration = choice(
            [-5, 0, 0.5, 5, 5, 10, 10, 20, 60, 65, 60 if machine == "A" else 3000]
        )
        reasons = [
            None,
            "",
            " \t",
            "No  Feed",
            "no\nfeed ",
            "ÉTÉ",
            "unknown",
            *[f"F{start}"] * 7,
        ]
        row = make_downtime_event(
            start, start + duration, machine, reason=choice(reasons)
        )
        duration_edge_cases = [
            *null_or_non_finite,
            -4.0,
            duration + 1.0,
            duration + 1.5,
        ]
        return corrupt_fields(
            row, 0.08, start_ts=[None], end_ts=[None], duration_min=duration_edge_cases
        )

    def generate_daily_rows(
        spec: TableSpec, first_offset: int, last_offset: int
    ) -> Rows:
        date_col, *value_cols = spec.columns
        days = [
            None,
            *(
                DAY + timedelta(days=n)
                for n in range(first_offset, last_offset + 1)
                if n != 1
            ),
        ]
        rows = (
            {date_col: d, **{name: rng.randint(-4, 40) / 4 for name in value_cols}}
            for d in days * 3
        )
        return [
            corrupt_fields(row, 0.2, **dict.fromkeys(value_cols, null_or_non_finite))
            for row in rows
        ]

    minutes_by_machine = {
        "A": [n * 2.5 + choice([0, 0, 0.01]) for n in range(2304)] + [700.0] * 120,
        "B": range(0, 5760, 5),
        "C": range(1300, 1700, 5),
    }
    telemetry = [
        generate_reading(minute, machine)
        for machine in machines
        for minute in minutes_by_machine.get(machine)
        or [5 * rng.randint(270, 310) for _ in range(14)]
        for _ in range(choice([0, 1, 1, 1, 1, 2]))
    ]
    telemetry += (
        rng.sample(telemetry, 200) + [reading(None)] * 60 + [reading(-9e6, "D")]
    )
    telemetry += [reading(1400, machine, tph=-3.0) for machine in ("null", None)] * 2
    rng.shuffle(telemetry)
    events = [generate_downtime_event(choice(["A"] * 5 + machines)) for _ in range(260)]
    record_keys = [
        "t|A",
        "t|A|fact_telemetry",
        "t|null",
        "t|",
        "bare",
        "2024-03-09 00:05:00.5|B|x",
    ]
    return {
        TELEMETRY: telemetry,
        RESENDS: [
            generate_reading(5 * rng.randint(250, 330), choice(machines))
            for _ in range(400)
        ],
        DOWNTIME: events + rng.sample(events, 20),
        EQUIPMENT: [
            registered(
                machine,
                choice(["Crushing", "Crushing", "Mill", None]),
                choice([0, 450, None]),
            )
            for machine in [
                "A",
                "A",
                "A",
                "B",
                "B",
                "C",
                "E",
                "E",
                "",
                "null",
                "spare",
                None,
            ]
        ],
        BENCHMARKS: [
            *[make_benchmark("A", 200.0, 5.0)] * 2,
            make_benchmark("A", 60.0, 15.0, None),
            make_benchmark("B", 200.0, 7.0, 50.0),
            make_benchmark("C", None, 5.0),
            make_benchmark("C", math.nan, math.inf, math.inf),
            make_benchmark("", 0.0, 0.0),
            make_benchmark("a"),
            make_benchmark(None),
        ],
        ASSAYS: generate_daily_rows(ASSAYS, -2, 4),
        PRICES: generate_daily_rows(PRICES, -2, 2),
        AUDIT_LOG: [
            {
                "dq_id": 3 * i - 20,
                "table_name": TELEMETRY.name,
                "record_key": choice(record_keys),
                "check_name": choice(["duplicate_key", "out_of_range"]),
                "check_result": "FAIL",
                "severity": choice(["HIGH", "MEDIUM"]),
                "created_ts": timestamp_at(rng.randint(0, 5000)),
            }
            for i in range(60)
        ],
    }
