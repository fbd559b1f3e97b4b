"""Assertion helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from feedgauge.sources.schemas import TABLES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def query_duckdb(folder: str, query: str):
    """Return a DuckDB relation for a query over the Parquet tables in ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return connection.sql(query)


def assert_matches_sql(result_df: DataFrame, folder: str, query: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the DuckDB query."""
    expected = query_duckdb(folder, query)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
