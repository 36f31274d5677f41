"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from arrears.model import INPUT_SCHEMAS

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, input_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result.

    The link IDs in `id_juncao` must match the query's, but may be assigned to links in any order.
    """
    expected = connect(input_dir).sql(query)
    types = (str(data_type).lower().replace(" ", "") for data_type in expected.types)
    schema = [
        (name, _SPARK_TYPES.get(t, t)) for name, t in zip(expected.columns, types)
    ]
    assert df.dtypes == schema, f"{df.dtypes} != {schema}"
    results = collect_rows(df), expected.fetchall()
    if "id_juncao" in df.columns:
        id_index = df.columns.index("id_juncao")
        assert_same_rows(*([(row[id_index],) for row in rows] for rows in results))
        results = (
            [
                (*row[:id_index], row[id_index] is None, *row[id_index + 1 :])
                for row in rows
            ]
            for rows in results
        )
    assert_same_rows(*results)
