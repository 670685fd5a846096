"""Per-asset metrics: momentum, scorecard, latest position, drawdown, volatility spikes and beta."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    datediff,
    desc,
    explode,
    first,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from moodtape.functions.numeric import percent_change
from moodtape.functions.stats import pearson, varies
from moodtape.functions.text import format_compact_number, dollars, format_percent
from moodtape.operators.features import symbol_date_window
from moodtape.operators.market import (
    DEFAULT_MOMENTUM_DAYS,
    TILE_CHANGE_PERIODS,
    compute_market_returns,
)
from moodtape.operators.series import (
    latest_snapshot,
    compute_pct_change,
    get_series_sort_columns,
)
from moodtape.sources.scratch import materialize

MOMENTUM_WINDOWS = (7, 30, 90)
SCORECARD_VOLATILITY_ROWS = 7
MIN_BETA_DAYS = 30
# Volatility must exceed its threshold by this margin, so that rounding error cannot flag a constant series.
SPIKE_MARGIN = 1e-9


def window_return(
    bars: DataFrame, windows: Sequence[int] = MOMENTUM_WINDOWS
) -> DataFrame:
    """Compute the percent change from a symbol's first close in each window to its own latest close.

    Missing values are not filled: the result is null if either close is null or the first is zero.
    """
    latest_first = Window.partitionBy("symbol").orderBy(desc("date"))
    # With one bar per day, an n-day window holds at most n + 1 bars; older rows are dropped before the shuffle.
    recent_bars = bars.withColumn("age", row_number().over(latest_first)).filter(
        col("age") <= max(windows) + 1
    )
    return (
        recent_bars.withColumn("end_date", first("date").over(latest_first))
        .withColumn("days", explode(lit(list(windows))))
        .filter(datediff("end_date", "date") <= col("days"))
        .groupBy("symbol", "days")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            percent_change(max_by("close", "date"), min_by("close", "date")).alias(
                "window_return"
            ),
        )
    )


def momentum_history(bars: DataFrame, days: int = DEFAULT_MOMENTUM_DAYS) -> DataFrame:
    """Compute the rolling ``window_return`` as of each bar's date."""
    window = (
        Window.partitionBy("symbol").orderBy(unix_date("date")).rangeBetween(-days, 0)
    )
    momentum = percent_change("close", first("close").over(window)).alias(
        "window_return"
    )
    return bars.select(
        "symbol", "date", first("date").over(window).alias("start_date"), momentum
    )


def asset_scorecard(
    combined: DataFrame, days: int = DEFAULT_MOMENTUM_DAYS
) -> DataFrame:
    """Return each symbol's momentum, recent volatility, and latest close, market health and volume.

    Symbols with null momentum are excluded.
    """
    latest_first = Window.partitionBy("symbol").orderBy(
        [desc(name) for name in get_series_sort_columns(combined)]
    )
    recency_rank = col("age")
    ranked = combined.withColumns(
        {
            "age": row_number().over(latest_first),
            "end_date": first("date").over(latest_first),
        }
    )
    start_close = max_by(
        "close", when(datediff("end_date", "date") <= days, recency_rank)
    )
    scorecard = ranked.groupBy("symbol").agg(
        percent_change(min_by("close", recency_rank), start_close).alias(
            "window_return"
        ),
        min_by("close", recency_rank).alias("latest_close"),
        avg(when(recency_rank <= SCORECARD_VOLATILITY_ROWS, col("volatility"))).alias(
            "avg_volatility"
        ),
        min_by("market_health", recency_rank).alias("market_health"),
        min_by("volume", recency_rank).alias("volume"),
    )
    return scorecard.filter(col("window_return").isNotNull())


def risk_return(scorecard: DataFrame) -> DataFrame:
    """Return the data points for the risk-return view, sorted by descending momentum."""
    points = scorecard.select(
        "symbol", "avg_volatility", "window_return", "volume", "market_health"
    )
    return points.orderBy(desc("window_return"), "symbol")


def position_snapshot(combined: DataFrame) -> DataFrame:
    """Return each symbol's latest row, with returns and volatility as percentages."""
    pct_columns = [
        (col(name) * 100).alias(f"{name}_pct") for name in ("returns", "volatility")
    ]
    return latest_snapshot(combined).select(
        "symbol", "date", "close", *pct_columns, "fear_greed", "market_health"
    )


def format_snapshot(snapshot: DataFrame) -> DataFrame:
    """Format a ``position_snapshot`` as report text, preserving nulls."""
    return snapshot.select(
        "symbol",
        "date",
        dollars(col("close")).alias("close_text"),
        format_percent(col("returns_pct"), plus="+").alias("returns_text"),
        format_percent(col("volatility_pct")).alias("volatility_text"),
        col("fear_greed").cast("string").alias("score_text"),
        dollars(col("market_health"), places=0).alias("health_text"),
    )


def volume_tiles(bars: DataFrame, periods: int = TILE_CHANGE_PERIODS) -> DataFrame:
    """Return each symbol's last known volume, its change over ``periods`` observations and a compact label."""
    tiles = compute_pct_change(
        bars, "volume", periods, by=["symbol"]
    ).withColumnRenamed("value", "volume")
    return tiles.select(
        "symbol",
        "volume",
        "change_pct",
        format_compact_number(col("volume"), "$").alias("label"),
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown over positive closes, with its peak, trough and recovery dates."""
    close = col("close")
    date = col("date")
    worst = col("worst")
    # Structs compare field by field, so negating the date makes max() break ties by earliest date.
    tiebreaker = (-unix_date(date)).alias("earliness")
    running_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = struct(
        (1 - close / col("peak.close")).alias("depth"), tiebreaker, date, "peak"
    )
    drawdowns = (
        bars.filter(close > 0)
        .withColumn("peak", F.max(struct(close, tiebreaker, date)).over(running_window))
        .withColumn("worst", F.max(drawdown).over(full_window))
    )
    has_drawdown = worst.depth > 0
    return drawdowns.groupBy("symbol").agg(
        F.max(worst.depth).alias("max_drawdown"),
        F.max(when(has_drawdown, worst.peak.date)).alias("peak_date"),
        F.max(when(has_drawdown, worst.date)).alias("trough_date"),
        F.min(
            when(has_drawdown & (date > worst.date) & (close >= worst.peak.close), date)
        ).alias("recovery_date"),
    )


def volatility_spikes(
    prices: DataFrame,
    lookback_bars: int = 90,
    min_periods: int = 30,
    sigmas: float = 3.0,
) -> DataFrame:
    """Return bars whose volatility is more than ``sigmas`` standard deviations above the symbol's trailing mean."""
    trailing_window = symbol_date_window().rowsBetween(-lookback_bars, -1)
    threshold = avg("volatility").over(trailing_window) + sigmas * stddev_pop(
        "volatility"
    ).over(trailing_window)
    valid_threshold = when(
        count("volatility").over(trailing_window) >= min_periods, threshold
    )
    with_threshold = prices.select(
        "symbol", "date", "volatility", valid_threshold.alias("threshold")
    )
    return with_threshold.filter(col("volatility") - col("threshold") > SPIKE_MARGIN)


def market_beta(prices: DataFrame, min_days: int = MIN_BETA_DAYS) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the market's daily median return."""
    returns = materialize(
        prices.select("symbol", "date", "returns").dropna(subset=["returns"])
    )
    return compute_betas(returns, compute_market_returns(returns), min_days)


def compute_betas(
    returns: DataFrame, market_returns: DataFrame, min_days: int = MIN_BETA_DAYS
) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on a precomputed daily ``market_return``."""
    asset_return = col("returns")
    market_return = col("market_return")
    beta = when(
        varies(market_return),
        try_divide(covar_pop(asset_return, market_return), var_pop(market_return)),
    )
    # Market returns have one row per day, so they are small enough to broadcast.
    fits = (
        returns.filter(asset_return.isNotNull())
        .join(broadcast(market_returns), "date")
        .groupBy("symbol")
        .agg(
            count("*").alias("day_count"),
            beta.alias("beta"),
            (avg(asset_return) - beta * avg(market_return)).alias("alpha"),
            pearson(asset_return, market_return).alias("corr"),
        )
    )
    return fits.filter(col("day_count") >= min_days)
