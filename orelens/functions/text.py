"""Parse raw text fields into typed columns and format values as text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from orelens.functions.numbers import ColumnOrName, as_column

# Placeholders that data loggers and spreadsheets write for missing CSV values.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Spark's casts also accept text such as "1d", "Infinity" or "2024", so validate the format too.
_NON_NUMERIC_PATTERN = "[^0-9.eE +-]"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d:\d\d)?\z"
)


def missing_to_null(field: ColumnOrName) -> Column:
    field = as_column(field)
    null_markers = F.expr(f"array{NULL_MARKERS}")
    return F.when(~F.array_contains(null_markers, field), field)


def parse_number(field: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, returning null if invalid."""
    field = as_column(field)
    number = field.try_cast("double")
    return F.when(
        (F.abs(number) < math.inf) & ~field.rlike(_NON_NUMERIC_PATTERN), number
    )


def parse_integer(field: ColumnOrName, data_type: DataType) -> Column:
    """Parse an integer such as ``1`` or ``1.0``. ``1.5`` yields null instead of being truncated."""
    number = parse_number(field)
    integer = F.coalesce(
        as_column(field).try_cast(data_type), number.try_cast(data_type)
    )
    return F.when(number % 1 == 0, integer)


def parse_date(field: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    field = as_column(field)
    return F.when(field.rlike(_DATE_PATTERN), field.try_cast("date"))


def parse_timestamp(field: ColumnOrName) -> Column:
    """Parse an ISO timestamp, returning null if invalid. Any UTC offset is dropped, not applied."""
    return F.regexp_extract(field, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_as(field: ColumnOrName, data_type: DataType) -> Column:
    """Parse the field as ``data_type``, returning null if invalid."""
    match data_type:
        case StringType():
            return as_column(field)
        case DoubleType():
            return parse_number(field)
        case IntegerType() | LongType():
            return parse_integer(field, data_type)
        case DateType():
            return parse_date(field)
        case TimestampNTZType():
            return parse_timestamp(field)
    raise TypeError(f"cannot read {data_type.simpleString()} from text")


def record_key(*parts: ColumnOrName) -> Column:
    """Build a pipe-delimited audit log key, writing ``null`` for missing parts."""
    strings = (
        F.coalesce(as_column(part).cast("string"), F.lit("null")) for part in parts
    )
    return F.concat_ws("|", *strings)


def normalize_reason(reason: ColumnOrName) -> Column:
    """Lowercase a downtime reason and normalize its whitespace, returning null if blank."""
    return F.nullif(
        F.lower(F.trim(F.regexp_replace(reason, r"[ \t\r\n]+", " "))), F.lit("")
    )


def normalize_id(equipment_id: ColumnOrName) -> Column:
    """Trim and lowercase an id, independently of Spark's locale."""
    trimmed = F.btrim(equipment_id, F.lit(" \t\r\n\N{NO-BREAK SPACE}"))
    return F.collate(F.lower(F.collate(trimmed, "UNICODE")), "UTF8_BINARY")


def format_two_decimals(value: ColumnOrName) -> Column:
    value = as_column(value)
    return F.when(value.isNotNull(), F.format_string("%.2f", value))
