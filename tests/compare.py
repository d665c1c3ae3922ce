"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.plans.statements import VIEWS
from meterline.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


@cache
def _connect_with_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = connect(data_dir)
    for name, view in VIEWS.items():
        connection.execute(f"CREATE TABLE {name} AS {view}")
    return connection


def run_sql(query: str, data_dir: str) -> pa.Table:
    return _connect_with_views(data_dir).sql(query).to_arrow_table()


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _connect_with_views(data_dir).sql(query).fetchall()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given SQL expressions, or all columns, as tuples sorted with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Cast timestamps to naive UTC and strip engine-specific list element names."""
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_list(column.type):
        return column.cast(pa.list_(column.type.value_type))
    return column


def _sorted_rows(columns: list[pa.ChunkedArray]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring column and row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    names = actual.column_names
    assert sorted(names) == sorted(expected.column_names), set(names) ^ set(
        expected.column_names
    )
    actual_cols, expected_cols = (
        [_normalize_column(table[name]) for name in names]
        for table in (actual, expected)
    )
    for name, left, right in zip(names, actual_cols, expected_cols):
        assert left.type == right.type, f"{name} is {left.type}, not {right.type}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual_cols), _sorted_rows(expected_cols)):
        if left != right:
            mismatches = {
                name: pair
                for name, *pair in zip(names, left, right)
                if not _values_equal(*pair)
            }
            assert not mismatches, f"{mismatches} in the row that begins {left[:3]}"
