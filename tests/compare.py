"""Helpers for comparing Spark results with reference results from DuckDB or plain Python."""

import inspect
import io
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def load_reference_sql(query: Callable) -> str | None:
    """Read ``sql/<function name>.sql`` next to the query's module, or return None if missing."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    """Run SQL over a folder of Parquet exports, each registered as a view named after its file."""
    with duckdb.connect() as connection:
        for export in Path(folder).glob("*.parquet"):
            files = export / "*.parquet" if export.is_dir() else export
            connection.read_parquet(str(files)).create_view(export.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert equal columns, types and rows, in any row order. A list holds one tuple per row."""
    actual = _to_arrow_table(actual)
    if isinstance(expected, list):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, actual.schema)
    expected = _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_compare_values(actual[name], expected[name]))
        assert not mismatches.size, (
            f"{mismatches.size} rows differ in {name}, first "
            f"{actual.take(mismatches[:1]).to_pylist()} != {expected.take(mismatches[:1]).to_pylist()}"
        )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so rounding cannot reorder rows that differ in them."""
    exact_columns = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    float_columns = {
        name: table[name].cast(pa.float32())
        for name in table.column_names
        if name not in exact_columns
    }
    keys = pa.table({**exact_columns, **float_columns})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    same_nulls = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        values = actual.to_numpy(), expected.to_numpy()
        return same_nulls & np.isclose(
            *values, RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE, True
        )
    return same_nulls & pc.equal(actual, expected).fill_null(True).to_numpy()
