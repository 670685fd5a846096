"""Returns, rolling volatility and volume change, computed from one bar per symbol and day.

"Previous" always means the symbol's previous bar, even across a gap in the calendar.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lit,
    max_by,
    row_number,
    stddev_samp,
    when,
)

from moodtape.functions.numeric import change
from moodtape.schemas import FEATURE_COLUMNS

VOLATILITY_WINDOW_BARS = 7

_PCT_CHANGE_SOURCES = {"returns": "close", "volume_change": "volume"}


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def add_daily_returns(bars: DataFrame, pad: bool = True) -> DataFrame:
    """Add ``returns``. With ``pad``, null closes are forward-filled for the calculation; ``close`` is unchanged."""
    return _add_pct_changes(bars, {"returns": "close"}, pad)


def volume_change(bars: DataFrame, pad: bool = True) -> DataFrame:
    """Add ``volume_change``, using the same rules as ``add_daily_returns``."""
    return _add_pct_changes(bars, {"volume_change": "volume"}, pad)


def add_rolling_volatility(
    bars: DataFrame, window_size: int = VOLATILITY_WINDOW_BARS
) -> DataFrame:
    """Add ``volatility``, the sample standard deviation of the last ``window_size`` returns; null if any is missing."""
    window = symbol_date_window().rowsBetween(1 - window_size, 0)
    is_complete = count("returns").over(window) == window_size
    return bars.withColumn(
        "volatility", when(is_complete, stddev_samp("returns").over(window))
    )


def add_features(bars: DataFrame, pad: bool = True) -> DataFrame:
    """Add returns, volatility and volume change with a single shuffle and sort."""
    return add_rolling_volatility(
        _add_pct_changes(bars, _PCT_CHANGE_SOURCES, pad)
    ).select(*bars.columns, *FEATURE_COLUMNS)


def history_tails(prices: DataFrame) -> DataFrame:
    """Return the bounded per-symbol state needed to compute features incrementally.

    This is each symbol's last six returns by date, joined to its last non-null close and volume. Both
    sides are reduced before the shuffle, so the full history is scanned but never shuffled.
    """
    recency_rank = row_number().over(Window.partitionBy("symbol").orderBy(desc("date")))
    ranked = prices.select("symbol", "date", "returns", recency_rank.alias("age"))
    last_non_null = prices.groupBy("symbol").agg(
        *(
            max_by(name, when(col(name).isNotNull(), col("date"))).alias(name)
            for name in _PCT_CHANGE_SOURCES.values()
        )
    )
    return (
        ranked.filter(col("age") < VOLATILITY_WINDOW_BARS)
        .drop("age")
        .join(last_non_null, "symbol")
    )


def compute_incremental_features(bars: DataFrame, tails: DataFrame) -> DataFrame:
    """Compute features for bars after their symbol's high-water ``mark``, matching a full recompute.

    ``tails`` comes from ``history_tails``. The mark is the symbol's last date in it, or null for a new symbol.
    """
    is_new = col("is_new")
    high_water_mark = col("mark")
    tail_rows = tails.withColumnRenamed("returns", "past_returns").withColumn(
        "is_new", lit(False)
    )
    history = (
        bars.withColumn("is_new", lit(True))
        .unionByName(tail_rows, allowMissingColumns=True)
        .withColumn(
            "mark", F.max(when(~is_new, col("date"))).over(Window.partitionBy("symbol"))
        )
        .filter(~is_new | high_water_mark.isNull() | (col("date") > high_water_mark))
    )
    returns = when(is_new, col("returns")).otherwise(col("past_returns"))
    features = add_rolling_volatility(
        _add_pct_changes(history, _PCT_CHANGE_SOURCES, pad=True).withColumn(
            "returns", returns
        )
    )
    return features.filter(is_new).select(*bars.columns, *FEATURE_COLUMNS, "mark")


def _add_pct_changes(
    bars: DataFrame, source_by_target: Mapping[str, str], pad: bool
) -> DataFrame:
    """Add each target column as the relative change in its source. The target temporarily holds the previous value."""
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_values, changes = {}, {}
    for target, source in source_by_target.items():
        previous_values[target] = (
            last(source, True).over(preceding_window)
            if pad
            else lag(source).over(symbol_date_window())
        )
        changes[target] = change(coalesce(source, target) if pad else source, target)
    return bars.withColumns(previous_values).withColumns(changes)
