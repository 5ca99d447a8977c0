"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.sources.tables import SCHEMAS
from farelake.specs import load_spec


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def run_spec(name: str, data_dir: str) -> pd.DataFrame:
    """Run the reference SQL for a query or shared fragment in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_spec(name)).to_arrow_table().to_pandas()


def as_pandas(df: DataFrame, key_columns: list[str]) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by ``key_columns``, which must form a unique key."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(key_columns, verify_integrity=True)
        .sort_index()
    )


def assert_matches_spec(actual: DataFrame | pa.Table, name: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the output of the query's reference SQL."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual, connection.sql(load_spec(name)).to_arrow_table())


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"\n{left}\n{right}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    return _sorted_rows(_as_arrow(df.select(*columns) if columns else df))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    tz_naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(tz_naive_fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _row_sort_key(row: Iterable[Any]) -> list[tuple]:
    def value_sort_key(value: Any) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, value.isoformat() if isinstance(value, dt.date) else value)

    return [value_sort_key(value) for value in row]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
