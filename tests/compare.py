"""Helpers for running DuckDB SQL over a folder of feeds and comparing the result with a DataFrame."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``folder`` registered as a view.

    Spilling is disabled so that a runaway query fails instead of filling the working directory.
    """
    with duckdb.connect() as connection:
        connection.execute("SET temp_directory = ''")
        connection.execute("SET memory_limit = '8GB'")
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(connection.sql(sql))


def approx_row(row: tuple, rel: float) -> tuple:
    """Wrap a row's numeric values in ``pytest.approx``, leaving other values to compare exactly."""
    return tuple(
        pytest.approx(value, rel=rel) if isinstance(value, int | float) else value
        for value in row
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a small tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            mismatches = [
                (a, b)
                for a, b in zip(actual[name].to_pylist(), expected[name].to_pylist())
                if a != b
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, first as {mismatches[:3]}"
            )
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in different rows"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-9,
            1e-11,
            err_msg=name,
        )
