"""Helpers for comparing a DataFrame with DuckDB's result on the same tables."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from attrlens.sources.tables import INPUT_SCHEMAS


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def collect_by_key(df: DataFrame, n_key_columns: int = 1) -> dict:
    """Collect rows into a dict that maps the leading key columns to the remaining columns. Keys must be unique."""
    rows = df.collect()
    by_key = {
        row[0] if n_key_columns == 1 else row[:n_key_columns]: row[n_key_columns:]
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def run_sql(
    tables_dir: str, sql: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.register(name, pq.read_table(f"{tables_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    for actual_field, expected_field in zip(actual_table.schema, expected.schema):
        if pa.types.is_integer(actual_field.type) or pa.types.is_floating(
            actual_field.type
        ):
            assert actual_field.type == expected_field.type, actual_field.name
    assert len(actual_table) == len(expected)
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row.values()
        ]
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
