"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tapewell.sources.tables import FIXED_SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in FIXED_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(
    actual_df: DataFrame,
    sql: str,
    data_dir: Path | str,
    sort_key: Callable | None = None,
) -> None:
    """Assert that columns, types and rows match the query result. Order is checked only if `sort_key` is given."""
    rows = actual_df.collect()
    assert sort_key is None or rows == sorted(
        rows, key=sort_key
    ), "the rows are out of order"
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(name), str(name).lower()) for name in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(rows, expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only `columns` if any are given."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.10g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
