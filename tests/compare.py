"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.schemas import TABLE_SCHEMAS


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles may differ by a relative ``tolerance``."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        ), (left, right)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert_same_rows(actual, collect_rows(expected))


def create_duckdb_with_views(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(_normalize_type(field.type))) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-15)
    return actual == expected
