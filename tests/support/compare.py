"""Helpers for collecting results and comparing them with each other or with reference SQL."""

from pathlib import Path

import duckdb
import pytest

from shelftide import plain_sql
from tests.support.exports import TABLES


def collect_records(df):
    """Collect a DataFrame as dictionaries in a deterministic order."""
    return _sort_records(df.toArrow().to_pylist())


def collect_tuples(df, *columns):
    """Collect a DataFrame, or the selected columns, as tuples sorted ascending with nulls first."""
    return [
        tuple(record.values())
        for record in collect_records(df.select(*columns) if columns else df)
    ]


def run_sql(export_dir, sql):
    """Run a DuckDB query against an export's tables and return an Arrow table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(export_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(sql).to_arrow_table()


def get_sql_records(export_dir, query_name, columns=None):
    """Return the rows of a reference SQL query as dictionaries, optionally limited to ``columns``."""
    table = run_sql(export_dir, plain_sql.load_statement(query_name))
    return table.select(columns or table.schema.names).to_pylist()


def assert_matches_sql(df, export_dir, query_name):
    """Assert that a DataFrame has the same columns, types and rows as the named reference SQL query."""
    actual = df.toArrow()
    expected = run_sql(export_dir, plain_sql.load_statement(query_name))
    assert actual.schema.names == expected.schema.names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_records(actual.to_pylist(), expected.to_pylist())


def assert_same_records(actual, expected):
    """Assert that the records are equal, ignoring row order and floating-point rounding error."""
    for actual_row, expected_row in zip(_sort_records(actual), _sort_records(expected)):
        if actual_row != expected_row:
            approx_floats = {
                name: pytest.approx(v, rel=1e-9, abs=1e-12)
                for name, v in expected_row.items()
                if isinstance(v, float)
            }
            assert (
                actual_row == expected_row | approx_floats
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_records(rows):
    return sorted(rows, key=lambda row: _null_safe_sort_key(list(row.values())))


def _null_safe_sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return 1, [_null_safe_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0, 0) if value is None else (1, value)
