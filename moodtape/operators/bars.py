"""Normalize and deduplicate raw prices into daily bars, and resample them to weekly and monthly bars."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from moodtape.distributed.salting import HotKeys
from moodtape.functions.numeric import finite, total
from moodtape.operators.scope import Symbols, filter_symbols
from moodtape.schemas import BAR_KEY, OHLCV_COLUMNS, PRICE_COLUMNS

DateLike = date | str

HISTORY_START = date(2020, 1, 1)
GRAINS = ("week", "month")
FLOOD_ROWS = 20_000


def normalize_prices(raw_prices: DataFrame, symbol: str | None = None) -> DataFrame:
    """Lowercase column names, cast ``date`` to a calendar date and replace non-finite prices with null.

    ``symbol`` sets the symbol column for a single-ticker feed. Other columns pass through.
    """
    df = raw_prices.toDF(*(name.lower() for name in raw_prices.columns))
    typed_columns = {
        name: finite(col(name).cast("double"))
        for name in PRICE_COLUMNS
        if name in df.columns
    }
    typed_columns["date"] = col("date").cast("date")
    if "volume" in df.columns:
        typed_columns["volume"] = col("volume").try_cast("bigint")
    if symbol is not None:
        typed_columns["symbol"] = lit(symbol)
    return df.withColumns(typed_columns)


def normalize_dated_bars(raw_prices: DataFrame) -> DataFrame:
    """Drop records with a null date and normalize the rest."""
    return normalize_prices(raw_prices.filter(col("date").isNotNull()))


def union_prices(*feeds: DataFrame) -> DataFrame:
    """Union the feeds by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


def is_on_or_after(column: str, start: DateLike) -> Column:
    """Return whether a date column is on or after ``start``."""
    return col(column) >= lit(str(start)).cast("date")


def filter_tracked_bars(
    bars: DataFrame,
    symbols: Symbols,
    start: DateLike = HISTORY_START,
    gathered: bool = False,
) -> DataFrame:
    """Filter to the bars a refresh loads: those for ``symbols`` on or after ``start``. See ``filter_symbols``."""
    return filter_symbols(bars.filter(is_on_or_after("date", start)), symbols, gathered)


def get_first_bars(
    raw_prices: DataFrame, arrival: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first record per symbol and date. Rows that tie on ``arrival`` must be exact duplicates."""
    return _deduplicate_daily_bars(raw_prices, "min_by", arrival)


def get_first_bars_by_symbol(
    raw_prices: DataFrame, arrival: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate like ``get_first_bars``, sharing the shuffle and sort that per-symbol windows already need.

    Skewed symbols (hot keys) are still deduplicated by aggregation before that shuffle.
    """
    hot_rows, other_rows = HotKeys(raw_prices, "symbol", FLOOD_ROWS).split(raw_prices)
    bars = get_first_bars(hot_rows, arrival).unionByName(
        normalize_dated_bars(other_rows)
    )
    sort_key = expr(f"({', '.join(arrival)})")
    previous_date = lag("date").over(
        Window.partitionBy("symbol").orderBy("date", sort_key.asc_nulls_last())
    )
    deduplicated = bars.withColumn(
        "repeated", previous_date.eqNullSafe(col("date"))
    ).filter(~col("repeated"))
    value_columns = [
        when(sort_key.isNotNull(), col(name)).alias(name)
        for name in bars.columns
        if name not in BAR_KEY
    ]
    return deduplicated.select(*BAR_KEY, *value_columns)


def get_latest_bars(
    raw_prices: DataFrame, arrival: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest record per symbol and date. Rows that tie on ``arrival`` must be exact duplicates."""
    return _deduplicate_daily_bars(raw_prices, "max_by", arrival)


def dedup_prices(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate like ``get_first_bars``, adding each bar's record count and number of distinct versions."""
    versions = (
        normalize_dated_bars(raw_prices)
        .groupBy(*BAR_KEY, *OHLCV_COLUMNS)
        .agg(F.min("seq").alias("first_seq"), count("*").alias("copies"))
    )
    return versions.groupBy(*BAR_KEY).agg(
        F.min("first_seq").alias("seq"),
        *(min_by(name, "first_seq").alias(name) for name in OHLCV_COLUMNS),
        F.sum("copies").alias("deliveries"),
        count("*").alias("versions"),
    )


def period_bars(bars: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Resample to one bar per symbol, grain and period. Weeks start on Monday; null prices are ignored."""

    def date_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col("date"))

    periods = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in grains
    ]
    # Repartition before exploding so that all grains share one shuffle of the daily bars.
    exploded = bars.repartition("symbol").select("*", inline(array(*periods)))
    return exploded.groupBy("symbol", "grain", "period_start").agg(
        min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", date_if_not_null("close")).alias("close"),
        total("volume").alias("volume"),
        count("*").alias("bar_count"),
    )


def _deduplicate_daily_bars(
    raw_prices: DataFrame, agg_func: str, arrival: Sequence[str]
) -> DataFrame:
    """Deduplicate by aggregation rather than window ranking, so duplicates are combined before the shuffle.

    Aggregating each column separately keeps the buffers fixed-width and lets Spark prune unused columns.
    """
    bars = normalize_dated_bars(raw_prices)
    sort_key = ", ".join(arrival)
    agg_exprs = [
        expr(f"{agg_func}(`{name}`, ({sort_key})) AS `{name}`")
        for name in bars.columns
        if name not in BAR_KEY
    ]
    return bars.groupBy(*BAR_KEY).agg(*agg_exprs)
