"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.definitions import with_common_tables
from starmart.sources.schemas import SOURCE_TABLES

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir: str):
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table_name in SOURCE_TABLES:
        path = Path(source_dir, f"src_{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW src_{table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def select(source_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. It may reference the shared CTEs of the SQL definitions."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(with_common_tables(query)).fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and tolerating floating-point summation error."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that `actual_df` has the same column names, column order, types and rows as the result of `sql`."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPE_NAMES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{actual_df.dtypes} instead of {expected_types}"
        assert_same_rows(actual_df.collect(), expected.fetchall())
