"""Helpers for building and collecting small test DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from moodtape.sources.scratch import create_small_dataframe


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day_number)


def series(
    spark: SparkSession, column_ddl: str, values_by_symbol: Mapping[str, Iterable]
) -> DataFrame:
    """Build a daily time series per symbol, starting at day 1. ``column_ddl`` is the value column's name and type."""
    rows = [
        (symbol, day(n), value)
        for symbol, values in values_by_symbol.items()
        for n, value in enumerate(values, 1)
    ]
    return create_small_dataframe(
        spark, f"symbol string, date date, {column_ddl}", rows
    )


def collect_column(
    df: DataFrame, column: str, order_by: Sequence[str] = ("date",)
) -> list:
    return [row[column] for row in df.orderBy(*order_by).collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
