"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return all rows."""
    return connect(data_dir).execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    expected_dtypes = [
        (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in fetch_rows(data_dir, f"DESCRIBE {sql}")
    ]
    assert result.dtypes == expected_dtypes
    assert_same_rows(result.collect(), fetch_rows(data_dir, sql))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def _non_float_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row if not isinstance(value, float)]
