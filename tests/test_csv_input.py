"""Tests for raw CSV ingestion. All file contents, including malformed ones, are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from orelens.functions.text import parse_as
from orelens.plans.load import inbox_audit, load_all
from orelens.sources.csv_input import CsvInbox, read_csv_lines, is_header_candidate
from orelens.sources.schemas import DOWNTIME, PRICES, TELEMETRY
from orelens.streaming.watch import watch_inbox
from tests.compare import assert_same_rows
from tests.plain_csv import parse_typed_records
from tests.plant import write_files

NOON = datetime(2024, 3, 10, 12)
VALID_VALUES_BY_TYPE = {
    DoubleType(): {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5, "1.2E3": 1200},
    IntegerType(): {"1": 1, "1.0": 1, " -3 ": -3, "2e1": 20},
    LongType(): {"9007199254740993": 9007199254740993},
    DateType(): {"2024-02-29": date(2024, 2, 29)},
    TimestampNTZType(): {
        "2024-03-10T12:00:00": NOON,
        "2024-03-10 12:00:00Z": NOON,
        "2024-03-10T12:00:00.25-06:00": NOON.replace(microsecond=250_000),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    },
}
INVALID_VALUES_BY_TYPE = {
    DoubleType(): [
        "ERR",
        "41,7",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "1\n",
        " ",
        ".",
    ],
    IntegerType(): ["1.5", "RUN", "3000000000", "1e999999999"],
    LongType(): ["1e30"],
    DateType(): ["2024-02-30", "2024-2-3", "2024", "2024-02-03T00:00:00"],
    TimestampNTZType(): [
        "2024-03-10",
        "2024-02-30 00:00:00",
        "2024-03-10 12:00",
        "now",
    ],
}


def read(spark, directory, files, spec=DOWNTIME):
    return CsvInbox.open(spark, write_files(directory, files), [spec]).read(spec)


def generate_downtime_csv(rng: random.Random) -> str:
    text_values = ["plain", " padded ", "a,b", 'say "hi"', '"', "NA", ""]
    text_values += ["größer 🔧", "#1", "c:\\", "reason"]
    if rng.random() < 0.5:
        text_values += [
            "two\nlines",
            "two\r\nlines",
            "\nfirst",
            "last,\n",
            "gap\n\nhere",
            "ends\r",
        ]
    values_by_column = {
        "equipment_id": ["A", "a ", "null"],
        "start_ts": [
            "2024-03-10T02:30:00",
            "2024-03-10 23:30:00-05:00",
            "open",
            "None",
        ],
        "end_ts": ["2024-03-11T00:00:00.5Z", ""],
        "duration_min": ["30", " 1e1 ", "?", "nan"],
        "reason": text_values,
        rng.choice(["shift", "crew, lead", "long\nname"]): text_values,
    }
    header = rng.sample(list(values_by_column), rng.randint(1, len(values_by_column)))
    num_records = rng.randint(0, 60)
    records = [
        [rng.choice(values_by_column[name]) for name in header]
        for _ in range(num_records)
    ]
    records = [
        rng.choice([row] * 30 + [row[:1], [*row, "beyond"], header]) for row in records
    ]
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    text = rng.choice(["", "\ufeff"])
    for fields in [header, *records]:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        eol = rng.choice(line_endings)
        text += (
            rng.choice([eol, *[""] * 5]) + buffer.getvalue().removesuffix("\r\n") + eol
        )
    return text if rng.random() < 0.7 else text.removesuffix(eol)


@pytest.mark.parametrize("kind", VALID_VALUES_BY_TYPE, ids=DataType.simpleString)
def test_parse_as_casts_valid_values_and_nulls_invalid_ones(spark, kind):
    cases = [
        *VALID_VALUES_BY_TYPE[kind].items(),
        *((text, None) for text in INVALID_VALUES_BY_TYPE[kind]),
    ]
    df = spark.createDataFrame([(text,) for text, _ in cases], "field string")
    assert_same_rows(df.withColumn("value", parse_as("field", kind)), cases)


@pytest.mark.parametrize(
    "split", [False, True], ids=["whole files", "files split among tasks"]
)
def test_reader_matches_python_csv_module_on_random_files(
    spark, tmp_path, request, configure, split
):
    if split:
        request.getfixturevalue("as_if_huge")
        configure(
            {
                "spark.sql.files.maxPartitionBytes": 900,
                "spark.sql.files.openCostInBytes": 1,
            }
        )
    rng = random.Random(split)
    files = {f"{n}/downtime_events.csv": generate_downtime_csv(rng) for n in range(30)}
    expected = [
        tuple(r.values())
        for text in files.values()
        for r in parse_typed_records(text, DOWNTIME)
    ]
    assert_same_rows(
        read(spark, tmp_path, files).select(*DOWNTIME.csv_headers), expected
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    text = "usd_per_mwh,date\n" + "55.5,2024-03-10\n" * 1000
    df = read(spark, tmp_path, {"power_prices.csv": text}, PRICES)
    partition_counts = (
        df.groupBy(F.spark_partition_id(), "price_date").count().collect()
    )
    assert len(partition_counts) > 3
    assert (
        sum(
            row["count"]
            for row in partition_counts
            if row.price_date == date(2024, 3, 10)
        )
        == 1000
    )


def test_extra_columns_are_preserved_without_shadowing_schema_columns(spark, tmp_path):
    files = {
        "a/telemetry.csv": "equipment_id,gateway,Status,day,v1.2\nA,gw1,up,Monday,x\n",
        "b/telemetry.csv": "status,equipment_id\n1,B\n",
    }
    df = read(spark, tmp_path, files, TELEMETRY)
    assert sorted(df.select("equipment_id", "status", "extra_fields").collect()) == [
        ("A", None, {"gateway": "gw1", "Status": "up", "day": "Monday", "v1.2": "x"}),
        ("B", 1, None),
    ]


def test_batch_and_streaming_loads_preserve_thousands_of_extra_columns(
    spark, tmp_path, store
):
    extras_by_site = {
        f"S{site}": {f"s{site}_{n}": str(n) for n in range(50)} for site in range(60)
    }
    files = {
        f"{site}/telemetry.csv": f"equipment_id,{','.join(extras)}\n{site},{','.join(extras.values())}\n"
        for site, extras in extras_by_site.items()
    }
    inbox = write_files(tmp_path / "inbox", files)
    load_all(spark, inbox, store.location, allow_missing=True)
    watch_inbox(spark, inbox, store.location)
    stored_rows = (
        store.read_all_columns(TELEMETRY)
        .select("equipment_id", "extra_fields")
        .collect()
    )
    assert len(stored_rows) == 2 * len(extras_by_site)
    assert all(extras == extras_by_site[site] for site, extras in stored_rows)


@pytest.mark.parametrize("other", ["plain", '"two\nlines"'])
def test_bare_carriage_return_is_not_a_record_delimiter(spark, tmp_path, other):
    text = f"equipment_id,reason\nA,x\ry\r\n\rB,z\r\r\nC,{other}\n"
    df = read(spark, tmp_path, {"downtime_events.csv": text}).select(
        "equipment_id", "reason"
    )
    assert_same_rows(df, [("A", "x\ry"), ("\rB", "z\r"), ("C", other.strip('"'))])


def test_data_rows_containing_column_names_are_not_header_candidates(spark, tmp_path):
    text = 'power_kw,"area"\r\n600,North area\r\n1.5,area\r\nNA,status unknown\r\n'
    lines_df = read_csv_lines(
        spark.read, write_files(tmp_path, {"telemetry.csv": text}), [TELEMETRY]
    )
    assert [
        row.line for row in lines_df.filter(is_header_candidate([TELEMETRY])).collect()
    ] == [text[:16]]


def test_unescaped_quotes_do_not_merge_records(spark, tmp_path):
    text = 'equipment_id,reason\nA,5" pipe\nB,"two\nlines"\nC,gap of 2"\nD,"chute, upper"\n'
    df = read(spark, tmp_path, {"downtime_events.csv": text}).select(
        "equipment_id", "reason"
    )
    reasons = ['5" pipe', "two\nlines", 'gap of 2"', "chute, upper"]
    assert_same_rows(df, list(zip("ABCD", reasons, strict=True)))


def test_empty_and_unrecognized_files_yield_no_rows(spark, tmp_path):
    files = {
        "a/downtime_events.csv": "",
        "b/downtime_events.csv": "\ufeff\r\n",
        "c/downtime_events.csv": "equipment_id,reason",
        "c/downtime_events.csv.bak": "equipment_id\nA\n",
        "c/old_downtime_events.csv": "equipment_id\nA\n",
    }
    df = read(spark, tmp_path, files)
    assert df.columns == [*DOWNTIME.columns, "source_file", "extra_fields"]
    assert df.isEmpty()


def test_report_distinguishes_missing_values_from_parse_failures(spark, tmp_path):
    files = {
        "a/power_prices.csv": 'date,usd_per_mwh\n2024-03-10,"41,7"\nsoon,NA\n2024-03-11\n',
        "b/power_prices.csv": "usd_per_mwh\n-900\n",
        "b/equipment_metadata.csv": 'equipment_id,area,nameplate_tph\n"N/A",ERR,1.5\n',
    }
    report = (
        CsvInbox.open(spark, write_files(tmp_path, files)).misfit_report().collect()
    )
    assert len(report) == 27
    assert sorted(row for row in report if any(row[2:])) == [
        ("dim_equipment", "area", 1, 0, 0),
        ("dim_equipment", "commissioned_date", 1, 1, 0),
        ("dim_equipment", "equipment_id", 1, 1, 0),
        ("dim_equipment", "nameplate_tph", 1, 0, 1),
        ("fact_power_price", "date", 4, 1, 1),
        ("fact_power_price", "usd_per_mwh", 4, 2, 1),
    ]


def test_inbox_audit_assigns_first_matching_verdict_to_each_file(spark, tmp_path):
    header = "date,usd_per_mwh\n"
    all_columns = "date,usd_per_mwh"
    cases = {
        header + '2024-03-10,1\n\n"a\nb",2\n': ("ok", 2, 0, "", ""),
        header + '"a\nb",2\n\n2024-03-10,1\n': ("ok", 2, 0, "", ""),
        header + "2024-03-10,1\n2024-03": ("cut_off", 2, 1, "", ""),
        "b,date,B,b\n1,2,3,4,5\n": ("changed_header", 1, 0, "usd_per_mwh", "B,b"),
        header: ("empty", 0, 0, "", ""),
        "\ufeff": ("empty", 0, 0, all_columns, ""),
        "": ("empty", 0, 0, all_columns, ""),
    }
    contents = [*cases, next(iter(cases)), ""]
    files = {f"site {n}/power_prices.csv": text for n, text in enumerate(contents)}
    inbox = write_files(tmp_path, files | {"site 9/Power_Prices.csv": header})
    rows = sorted(
        inbox_audit(spark, inbox).collect(), key=lambda row: row.file.split("/")[-2]
    )
    expected = [
        ("fact_power_price", *audit_fields, None) for audit_fields in cases.values()
    ]
    expected.append(("fact_power_price", "copy", 2, 0, "", "", rows[0].file))
    expected.append(("fact_power_price", "empty", 0, 0, all_columns, "", rows[6].file))
    assert [row[1:] for row in rows] == [*expected, (None, "stray", *[None] * 5)]
