"""Read a directory of CSV files whose headers differ from file to file.

Spark's CSV source applies one schema by position to all files, which silently misaligns columns
when a logger orders them differently. This module uses two passes instead: the first detects each
file's header, and the second splits the records and resolves columns by name.

Files are read as lines, so a large file is split across many tasks. Only irregular files, such as
those with a line break inside a quoted field, need a shuffle to reassemble their records.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType

from orelens.functions.text import parse_as, missing_to_null
from orelens.operators.ordered import Scan, apply_per_group, running_sum
from orelens.operators.skew import Lookup
from orelens.sources.schemas import INPUT_TABLES, TEXT, TableSpec

# Map column holding the values of CSV columns that the table spec does not declare.
EXTRA_FIELDS = "extra_fields"

_FILE_KEY = ["source_file"]
_LINEAGE_COLUMNS = ("source_file", "load_ts")

_RECORD_TEXT = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
_HAS_TEXT = r"line NOT IN ('', '\r')"
# An opening, closing or escaped quote is adjacent to a comma, another quote or a line boundary.
# A quote within other text, as in 5" pipe, is a literal character and is not counted.
_QUOTE_COUNT = r"""if(contains(line, '"'), regexp_count(line, r'(?<![^,"])"|"(?=[,"]|\r?\z)'), 0)"""

# Possessive quantifiers keep Java's matcher from recursing once per character of a long field.
# A carriage return belongs to the field unless the line ends with it.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_CONTENT_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+'
_NUMBER_OR_TIME_PATTERN = r'(?:^|,)"? *[-+.]?[0-9][-+.:0-9TZ ]*+"?(?:,|$)'


def read_csv_lines(
    reader: DataFrameReader | DataStreamReader,
    directory: str,
    tables: Sequence[TableSpec],
) -> DataFrame:
    """Recursively read the lines of every file that matches one of the tables' CSV file names.

    A file's modification time is used as the load timestamp of its rows.
    """
    file_names = ",".join(spec.csv_name for spec in tables)
    lines = reader.text(
        str(directory),
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=f"{{{file_names}}}",
    )
    return lines.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_name",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS load_ts",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


class CsvInbox:
    """Parses ``read_csv_lines`` output into typed tables. Construction runs header detection."""

    def __init__(self, lines: DataFrame, tables: Sequence[TableSpec]):
        self._lines = lines
        self._tables = tables
        self._declared = sorted(
            {header for spec in tables for header in spec.csv_headers.values()}
        )
        self._learn_layouts(_inspect_files(lines, tables))
        if not all(layout.has_header for layout in self._layouts):
            self._learn_layouts(_resolve_missing_headers(lines, self._files))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        directory: str,
        tables: Sequence[TableSpec] = INPUT_TABLES,
    ) -> "CsvInbox":
        return cls(read_csv_lines(spark.read, directory, tables), tables)

    def missing_files(self) -> list[str]:
        """Return the expected file names for which no file with at least a header exists."""
        found_names = {layout.file_name for layout in self._layouts}
        return [
            spec.csv_name for spec in self._tables if spec.csv_name not in found_names
        ]

    def headers(self) -> DataFrame:
        """Return ``source_file`` and the header's column ``names`` for every non-blank file."""
        return self._files.entries.select("source_file", "names")

    def records(self, spec: TableSpec) -> DataFrame:
        """Return the raw ``fields`` of the table's records, joined with their file layouts."""
        lines = self._lines.filter(F.col("file_name") == spec.csv_name)
        records = lines.filter(_HAS_TEXT).selectExpr(
            *_LINEAGE_COLUMNS, f"{_RECORD_TEXT} AS record"
        )
        records = self._files.join_onto(records).filter("regular AND record != header")
        if not all(layout.regular for layout in self._layouts_of(spec)):
            reassembled = _assemble_multiline_records(lines, self._files, "NOT regular")
            reassembled = reassembled.filter("NOT is_header").drop("is_header")
            records = records.unionByName(self._files.join_onto(reassembled))
        return records.withColumn("fields", _split_fields("record"))

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the table's records with typed columns, ``source_file`` and ``extra_fields``.

        Missing and unparseable values become null. ``extra_fields`` maps each undeclared column in
        the record's source file to its string value, and is null if the file has none.
        """
        typed_columns = {
            name: _parse_field(F.col(name), spec.columns[name])
            for name in spec.csv_headers
        }
        extra_fields = F.lit(None).cast("map<string, string>")
        if any(layout.has_extras for layout in self._layouts_of(spec)):
            extra_values = F.transform_values(
                "extras", lambda _, index: _parse_field(F.get("fields", index), TEXT)
            )
            extra_fields = F.when(F.size("extras") > 0, extra_values)
        df = self._fields(spec).withColumns(typed_columns)
        return df.select(*spec.columns, "source_file", extra_fields.alias(EXTRA_FIELDS))

    def misfit_report(self) -> DataFrame:
        """Count the missing and unparseable values in each input column."""
        return reduce(DataFrame.unionByName, map(self._misfits, self._tables))

    def _learn_layouts(self, files: DataFrame) -> None:
        """Build a lookup of column positions per file and collect each table's distinct layouts."""
        positions = ", ".join(
            f"int(array_position(names, '{name}'))" for name in self._declared
        )
        extra_headers = F.array_except("names", declared_headers(self._tables))
        extra_indices = F.transform(
            extra_headers, lambda name: F.array_position("names", name) - 1
        )
        files = files.withColumn(
            "names", F.transform(_split_fields("header"), _undouble_quotes)
        )
        layout_columns = {
            "positions": F.expr(f"array({positions})"),
            "extras": F.map_from_arrays(
                extra_headers, extra_indices.cast("array<int>")
            ),
        }
        self._files = Lookup(files.withColumns(layout_columns), _FILE_KEY)
        flags = (
            "regular",
            "header IS NOT NULL AS has_header",
            "size(extras) > 0 AS has_extras",
        )
        self._layouts = (
            self._files.entries.selectExpr("file_name", *flags).distinct().collect()
        )

    def _layouts_of(self, spec: TableSpec) -> list[Row]:
        return [layout for layout in self._layouts if layout.file_name == spec.csv_name]

    def _fields(self, spec: TableSpec) -> DataFrame:
        """Return the records with each column as a raw string, null if a file or record lacks it."""
        fields = {
            name: F.expr(f"get(fields, positions[{self._declared.index(header)}] - 1)")
            for name, header in spec.csv_headers.items()
        }
        return self.records(spec).withColumns(fields)

    def _misfits(self, spec: TableSpec) -> DataFrame:
        def build_stats(name: str, header: str) -> Column:
            field = missing_to_null(name)
            record_count = F.count("*")
            non_null_count = F.count(field)
            return F.struct(
                F.lit(header).alias("column_name"),
                record_count.alias("records"),
                (record_count - non_null_count).alias("missing"),
                (non_null_count - F.count(parse_as(field, spec.columns[name]))).alias(
                    "misfits"
                ),
            )

        stats = F.array(
            *(build_stats(name, header) for name, header in spec.csv_headers.items())
        )
        stats_df = self._fields(spec).agg(stats.alias("tallies"))
        return stats_df.select(
            F.lit(spec.name).alias("table_name"), F.inline("tallies")
        )


def declared_headers(tables: Sequence[TableSpec]) -> Column:
    """Return the declared headers of the table matching ``file_name``, or null if none matches."""
    cases = " ".join(
        f"WHEN '{spec.csv_name}' THEN array{tuple(spec.csv_headers.values())}"
        for spec in tables
    )
    return F.expr(f"CASE file_name {cases} END")


def is_header_candidate(tables: Sequence[TableSpec]) -> Column:
    """Check whether a line has a declared column name and no numeric or timestamp fields."""

    def build_when_clause(spec: TableSpec) -> str:
        headers = spec.csv_headers.values()
        contains_header = " OR ".join(
            f"contains(line, '{header}')" for header in headers
        )
        header_pattern = f'(?:^|,)"?(?:{"|".join(headers)})"?(?:,|$)'
        return f"WHEN '{spec.csv_name}' THEN ({contains_header}) AND line RLIKE '{header_pattern}'"

    has_column_name = F.expr(
        f"CASE file_name {' '.join(map(build_when_clause, tables))} END"
    )
    return has_column_name & ~F.col("line").rlike(_NUMBER_OR_TIME_PATTERN)


def _split_fields(column_name: str) -> Column:
    """Split a record into fields and strip their enclosing quotes. Inner quotes stay escaped."""
    record = F.col(column_name)
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def _undouble_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def _parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a raw field. Only strings need a null marker check, as markers parse as no other type."""
    return (
        _undouble_quotes(missing_to_null(field))
        if data_type == TEXT
        else parse_as(field, data_type)
    )


def _inspect_files(lines: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return one row per non-blank file with its ``header``, if detected, and a ``regular`` flag.

    In a regular file every line is a complete record, and the header is identifiable by its text
    alone. Only header candidates retain their text, so all other lines are just counted and never
    sorted or shuffled.
    """
    is_candidate = F.col("closed") & is_header_candidate(tables)
    return (
        lines.filter(_HAS_TEXT)
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("closed", F.expr(f"{_QUOTE_COUNT} % 2 = 0"))
        .withColumn("candidate", F.when(is_candidate, F.expr(_RECORD_TEXT)))
        .groupBy("source_file", "file_name", "block", "candidate")
        .agg(
            F.min("position").alias("position"),
            F.count("*").alias("copies"),
            F.bool_and("closed").alias("closed"),
        )
        .withColumn(
            "copies", F.expr("sum(copies) OVER (PARTITION BY source_file, candidate)")
        )
        .groupBy("source_file", "file_name")
        .agg(
            F.expr("min_by(candidate, (block, position)) AS header"),
            F.expr(
                "every(closed) AND min_by(copies, (block, position)) = 1 AS regular"
            ),
        )
    )


def _resolve_missing_headers(lines: DataFrame, layouts: Lookup) -> DataFrame:
    """Resolve headers that span multiple lines or contain no declared column names."""
    files = layouts.entries.select("source_file", "file_name", "header", "regular")
    unresolved_files = files.filter("header IS NULL")
    headers = _assemble_multiline_records(lines, layouts, "header IS NULL").filter(
        "is_header"
    )
    resolved_files = headers.join(unresolved_files, "source_file")
    return files.filter("header IS NOT NULL").union(
        resolved_files.select("source_file", "file_name", "record", F.lit(False))
    )


def _assemble_multiline_records(
    lines: DataFrame, layouts: Lookup, file_filter: str
) -> DataFrame:
    """Assemble records for files matching ``file_filter``, merging lines while a quote is open."""
    order_by = ["block", "position"]

    def merge_lines(df: DataFrame, scan: Scan) -> DataFrame:
        quote_counts = scan(
            df, _FILE_KEY, order_by, quotes_so_far=running_sum(F.expr(_QUOTE_COUNT))
        )
        is_record_start = F.expr(
            f"int({_HAS_TEXT} AND (quotes_so_far - {_QUOTE_COUNT}) % 2 = 0)"
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct(*order_by, "line")))
        return (
            scan(
                quote_counts,
                _FILE_KEY,
                order_by,
                record_no=running_sum(is_record_start),
            )
            .groupBy(*_LINEAGE_COLUMNS, "record_no")
            .agg(F.array_join(sorted_lines["line"], "\n").alias("text"))
        )

    indexed_lines = lines.drop("file_name").withColumn(
        "position", F.monotonically_increasing_id()
    )
    indexed_lines = (
        layouts.join_onto(indexed_lines)
        .filter(file_filter)
        .select(*indexed_lines.columns)
    )
    # An unmatched quote at the end of a field merges separate records, so split them again.
    records = F.posexplode(F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0))
    return (
        apply_per_group(indexed_lines, _FILE_KEY, merge_lines)
        .select("*", records.alias("part", "record"))
        .selectExpr(
            *_LINEAGE_COLUMNS, "record", "record_no = 1 AND part = 0 AS is_header"
        )
    )
