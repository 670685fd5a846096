"""Latest values and trailing statistics of a time series, overall or per group.

Each operator keeps only a few rows per group, and Spark applies that limit before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from moodtape.functions.numeric import percent_change


def get_series_sort_columns(rows: DataFrame) -> list[str]:
    """Return the sort columns for a series: date, then score as a tiebreaker for days with multiple scores."""
    return [name for name in ("date", "fear_greed") if name in rows.columns]


def get_chronological_sort_columns(rows: DataFrame) -> list[str]:
    """Return the columns that sort a multi-symbol table chronologically."""
    return [name for name in ("date", "symbol", "fear_greed") if name in rows.columns]


def sort_chronologically(rows: DataFrame) -> DataFrame:
    """Sort all rows by date, symbol and score."""
    return rows.orderBy(get_chronological_sort_columns(rows))


def get_last_n_rows(
    rows: DataFrame, n: int, by: Sequence[str] = (), order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``n`` rows per group by ``order_by``, which defaults to ``get_series_sort_columns``."""
    descending_order = [
        desc(name) for name in order_by or get_series_sort_columns(rows)
    ]
    if not by:
        return rows.orderBy(descending_order).limit(n)
    recency_rank = row_number().over(Window.partitionBy(*by).orderBy(descending_order))
    return rows.withColumn("age", recency_rank).filter(col("age") <= n).drop("age")


def latest_snapshot(rows: DataFrame) -> DataFrame:
    """Return the latest row for each symbol, including any null values."""
    return get_last_n_rows(rows, 1, by=["symbol"])


def get_latest_value(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's latest date and the value of ``column`` on that date, even if it is null."""
    return get_last_n_rows(rows, 1, by).select(*by, "date", column)


def compute_trailing_mean(
    rows: DataFrame, column: str, window_size: int = 7
) -> DataFrame:
    """Compute the mean of ``column`` over each symbol's last ``window_size`` rows, ignoring nulls."""
    return (
        get_last_n_rows(rows, window_size, by=["symbol"])
        .groupBy("symbol")
        .agg(avg(column).alias(f"avg_{column}"))
    )


def compute_pct_change(
    rows: DataFrame, column: str, periods: int = 7, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's last non-null ``value`` and its ``change_pct`` over ``periods`` observations.

    Nulls do not count as observations. ``change_pct`` and ``base_date`` are null if there are too few
    observations; ``change_pct`` is also null if the base value is 0.
    """
    value = col(column)
    sort_columns = get_series_sort_columns(rows)
    recent_rows = get_last_n_rows(
        rows.withColumn("observed", value.isNotNull()),
        periods + 1,
        by,
        ["observed", *sort_columns],
    )
    sort_key = when(col("observed"), struct(*sort_columns))
    has_enough_history = count(value) > periods
    return recent_rows.groupBy(*by).agg(
        max_by(value, sort_key).alias("value"),
        when(
            has_enough_history,
            percent_change(max_by(value, sort_key), min_by(value, sort_key)),
        ).alias("change_pct"),
        F.max(sort_key).date.alias("date"),
        when(has_enough_history, F.min(sort_key).date).alias("base_date"),
    )
