"""Helpers for order-insensitive row comparison and for running reference SQL in DuckDB."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chargebook.sources.tables import SCHEMAS


def run_duckdb(sql: str, tables_dir: str) -> pa.Table:
    """Run ``sql`` against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def as_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in (0.0 if isinstance(value, float) else value for value in row)
    ]
    return repr(exact_values), [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual, expected = (
        sorted(as_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or (
            len(row) == len(expected_row) and all(map(_is_close, row, expected_row))
        )
        assert (
            matches
        ), f"got {row}, wanted {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
