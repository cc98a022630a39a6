"""Test helpers for loading and comparing query results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


class Stopped(Exception):
    """Raised to simulate a crash."""


def rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples."""
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value)
        for value in floats_last
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match in value and type, allowing for floating-point summation error."""
    actual, expected = rows(actual), rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def run_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(sql)


def query_duckdb_records(data_dir: str, sql: str) -> list[dict]:
    """Return the result rows of `run_duckdb` as dictionaries."""
    result = run_duckdb(data_dir, sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table's rows as dictionaries, converting NaN to None."""
    return [
        {name: None if value != value else value for name, value in row.items()}
        for row in pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
