"""Helpers for reading and comparing results and input tables as plain Python values."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def query(data_dir, sql):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    return connect_duckdb(data_dir).sql(sql).to_arrow_table()


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as tuples, preserving row order. Timestamps become naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return [
        tuple(map(_strip_timezone, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def sorted_rows(result, *columns):
    """Return the output of ``rows`` in ascending order with nulls first."""
    return sort_nulls_first(rows(result, *columns))


def sort_nulls_first(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_result(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _get_column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
