"""Helpers for comparing a DataFrame with a DuckDB query result or another DataFrame."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return pa.table(connection.sql(sql))


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not _contains_floats(value)
    ]
    return non_float_values, [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _contains_floats(value):
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_floats, value))
    )


def _is_close(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _normalize_table(table):
    """Return (column name, type string) pairs and the rows in canonical order, with timestamps cast to integers."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    types = [
        (
            f.name,
            str(f.type.value_type) + "[]" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]
    types = [
        (name, "timestamp" if dtype.startswith("timestamp") else dtype)
        for name, dtype in types
    ]
    columns = {
        name: table[name].cast(pa.int64()) if dtype == "timestamp" else table[name]
        for name, dtype in types
    }
    return types, sorted(pa.table(columns).to_pylist(), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and with a 1e-9 tolerance for doubles."""
    (actual_types, actual_rows), (expected_types, expected_rows) = _normalize_table(
        actual
    ), _normalize_table(expected)
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"
