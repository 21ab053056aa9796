"""Pure-Python reference implementation of the CSV parsing rules, used to test the Spark reader."""

import csv
import io
import math
import re
from datetime import date, datetime

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    TimestampNTZType,
)

from orelens.sources.schemas import TableSpec

NULL_MARKERS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}


def parse_text_records(text: str, spec: TableSpec) -> list[dict]:
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *rows = [fields for fields in reader if fields] or [[]]
    records = [dict(zip(header, fields, strict=False)) for fields in rows]
    return [
        {
            name: None if record.get(header, "") in NULL_MARKERS else record[header]
            for name, header in spec.csv_headers.items()
        }
        for record in records
    ]


def parse_typed_records(text: str, spec: TableSpec) -> list[dict]:
    return [
        {name: cast_field(field, spec.columns[name]) for name, field in record.items()}
        for record in parse_text_records(text, spec)
    ]


def cast_field(field: str | None, data_type: DataType):
    if field is None or data_type == StringType():
        return field
    try:
        if data_type == DateType():
            return date.fromisoformat(field) if len(field) == 10 else None
        if data_type == TimestampNTZType():
            has_seconds = re.match(r".{10}[T ]\d\d:\d\d:\d\d", field)
            return (
                datetime.fromisoformat(field).replace(tzinfo=None)
                if has_seconds
                else None
            )
        number = float(field)
    except ValueError:
        return None
    if not math.isfinite(number):
        return None
    if data_type == DoubleType():
        return number
    return int(number) if number.is_integer() else None
