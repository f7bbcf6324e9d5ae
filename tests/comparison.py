"""Compare a DataFrame with DuckDB's result over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lexiloom.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Return the column names and rows of a DuckDB query over a data directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that columns and rows match the query, ignoring row order. Return the row count."""
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_rows(result, expected)
    return len(expected)


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = sorted(map(tuple, result.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row!r:.500} != {expected_row!r:.500}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value]
    return value is not None, (
        float(f"{value:.7g}") if isinstance(value, float) else value
    )


def _values_equal(first, second) -> bool:
    if isinstance(first, (list, tuple)) and isinstance(second, (list, tuple)):
        return len(first) == len(second) and all(map(_values_equal, first, second))
    if isinstance(first, float) and isinstance(second, (int, float)):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second
