"""Helpers for comparing a job's output with a DuckDB reference query on the same tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that `df` has the same columns, types and rows as the query, ignoring row order."""
    actual = _plain(df.toArrow())
    expected = _plain(pa.table(connect_duckdb(data_dir).sql(sql)))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_counts = _rows(actual)
    expected_counts = _rows(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_non_float_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_non_float_key)
    assert len(extra) == len(missing), f"extra: {extra[:3]}, missing: {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert _non_float_key(row) == _non_float_key(
            expected_row
        ), f"{row} is not {expected_row}"
        assert _float_values(row) == pytest.approx(
            _float_values(expected_row), rel=1e-9
        ), row


def _plain(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC to match the SQL output."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _rows(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _float_values(row: tuple) -> list[float]:
    return [value for value in row if isinstance(value, float)]
