"""Helpers for looking up jobs by name, evaluating their SQL definitions, and comparing rows."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deskclock import definitions
from tests.support.desks import INPUT_SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def fetch_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: list[dict],
    *,
    ordered=False,
    tolerance=1e-12,
) -> None:
    """Assert that column names, column order and rows match, including duplicate rows."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _values_match(value, expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def _sort_key(row: dict) -> list[str]:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats + [
        f"{value + 0.0:.8e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
