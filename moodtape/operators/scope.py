"""Symbol and date filters, and basic table summaries."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit

Symbols = DataFrame | Iterable[str]

DEFAULT_LOOKBACK_DAYS = 90


def filter_symbols(
    df: DataFrame, symbols: Symbols, gathered: bool = False
) -> DataFrame:
    """Keep rows whose symbol exactly matches one of ``symbols``. Duplicate symbols do not duplicate rows.

    Set ``gathered`` if a window has already partitioned ``df`` by symbol, so that an inner join is used.
    Spark would push a semi join below that window, where it would need an extra shuffle.
    """
    if isinstance(symbols, DataFrame):
        how = "inner" if gathered else "left_semi"
        return df.join(symbols.select("symbol").distinct(), "symbol", how).select(
            df.columns
        )
    return df.filter(col("symbol").isin(list(symbols)))


def latest_date(df: DataFrame) -> Column:
    """Return the maximum ``date`` as a scalar subquery, usable in expressions on any DataFrame."""
    return df.agg(F.max("date")).scalar()


def filter_lookback(
    df: DataFrame,
    days: int | None = DEFAULT_LOOKBACK_DAYS,
    anchor: Column | date | None = None,
) -> DataFrame:
    """Keep rows at most ``days`` before ``anchor``, inclusive, so 90 days span 91 dates.

    ``anchor`` defaults to the latest date in ``df``. If ``days`` is None or 0, all rows are kept.
    """
    if not days:
        return df
    anchor_date = latest_date(df) if anchor is None else lit(anchor)
    return df.filter(col("date") >= date_sub(anchor_date, days))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.dropna(subset=list(columns))


def list_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct symbols, sorted by code point."""
    return df.select("symbol").distinct().orderBy("symbol")


def get_distinct_dates(df: DataFrame) -> DataFrame:
    """Return the distinct dates across all symbols."""
    return df.select("date").distinct()


def get_last_update_date(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest date, overall or per group. The overall date is null for an empty table."""
    return df.groupBy(*by).agg(F.max("date").alias("last_date"))


def count_rows_per_symbol(df: DataFrame) -> DataFrame:
    """Return the row count for each symbol."""
    return df.groupBy("symbol").agg(count("*").alias("row_count"))
