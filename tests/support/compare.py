"""Helpers for comparing Spark results with DuckDB query results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from foliowatch.schemas import INPUT_SCHEMAS


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple:
    sort_keys = [
        (value is not None, repr(value) if isinstance(value, list | tuple) else value)
        for value in row
    ]
    return tuple(
        (is_not_null, round(value, 6) if isinstance(value, float) else value)
        for is_not_null, value in sort_keys
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with nulls first and timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        map(_normalize_value, table.select(columns or table.column_names).to_pylist()),
        key=_row_sort_key,
    )


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    estimated_columns: Sequence[str] = (),
) -> None:
    """Assert equal columns and rows, ignoring row order. ``estimated_columns`` may differ by the larger of 5% or 1."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    columns = sorted(actual.column_names, key=lambda name: name in estimated_columns)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual, *columns),
        collect_sorted_rows(expected, *columns),
        strict=True,
    ):
        for name, actual_value, expected_value in zip(
            columns, actual_row, expected_row, strict=True
        ):
            matches = (
                abs(actual_value - expected_value) <= max(1, 0.05 * expected_value)
                if name in estimated_columns
                else _values_match(actual_value, expected_value)
            )
            assert matches, f"{name} differs: got {actual_row}, expected {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
