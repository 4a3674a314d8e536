"""Helpers for comparing a Spark result with a DuckDB query over the same files."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the query's, ignoring row order and float summation error."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _close(got, wanted), f"{got} instead of {wanted}"


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_inexact = [
        pa.types.is_floating(field.type) or pa.types.is_list(field.type)
        for field in table.schema
    ]

    def exact_values_first(row: tuple) -> list[str]:
        values = sorted(zip(is_inexact, row), key=lambda pair: pair[0])
        return [
            repr(value.timestamp() if isinstance(value, datetime) else value)
            for _, value in values
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=exact_values_first
    )


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
