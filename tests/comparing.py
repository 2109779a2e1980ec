"""Helpers for comparing a Spark result with an equivalent DuckDB query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the ``sql`` query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _spark_type(str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"{result.dtypes} instead of {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order. Floats use a tolerance because summation order can differ."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _spark_type(duckdb_type: str) -> str:
    return (
        f"array<{_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _is_close(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(wanted, (list, tuple)) and found is not None:
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return (
        isinstance(wanted, float)
        and found is not None
        and math.isclose(found, wanted, abs_tol=1e-11)
    )
