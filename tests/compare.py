"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from valuescreen.schemas import TABLE_SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "double": "DOUBLE",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match. The SQL may omit only the ``last_update`` timestamp."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        expected_rows = expected.fetchall()
    actual_rows = [row.asDict() for row in result_df.collect()]
    actual_schema = {name: _DUCKDB_TYPES[dtype] for name, dtype in result_df.dtypes}
    if "last_update" in actual_schema and "last_update" not in dict(expected_schema):
        del actual_schema["last_update"]
        timestamps = {row.pop("last_update") for row in actual_rows}
        assert len(timestamps) <= 1 and None not in timestamps
    assert (
        list(actual_schema.items()) == expected_schema
    ), f"{actual_schema} != {expected_schema}"
    assert_same_rows([row.values() for row in actual_rows], expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal in any order, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value) if isinstance(value, (str, int, date)) else "" for value in row
    ]
    null_nan_flags = [(value is None, value != value) for value in row]
    float_values = [
        value if isinstance(value, float) and value == value else 0.0 for value in row
    ]
    return exact_values, null_nan_flags, float_values
