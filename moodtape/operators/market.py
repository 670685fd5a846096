"""Market-wide daily aggregates and KPIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    expr,
    row_number,
    struct,
    when,
    zeroifnull,
)

from moodtape.distributed.median import aggregate_with_median
from moodtape.distributed.ordering import with_range_block_id
from moodtape.functions.numeric import total
from moodtape.functions.text import format_compact_number, format_percent
from moodtape.operators.scores import add_market_health
from moodtape.operators.series import compute_pct_change

DRIVER_METRICS = ("close", "volume", "volatility", "market_health")
DEFAULT_MOMENTUM_DAYS = 30
# Lookback, in observations, for the change shown on the volatility and volume KPI tiles.
TILE_CHANGE_PERIODS = 5


def aggregate_daily_metrics(combined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily row count, mean health, total volume (0 if all null) and mean volatility, including duplicates."""
    return combined.groupBy(*by, "date").agg(
        F.count("*").alias("row_count"),
        avg("market_health").alias("mean_health"),
        total("volume").alias("total_volume"),
        avg("volatility").alias("mean_volatility"),
    )


def compute_daily_market_series(prices: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute ``aggregate_daily_metrics`` for the combined table, plus each day's distinct symbol count.

    Health is linear in the score, so each bar is scored once with the daily mean, and the totals are
    then multiplied by the day's number of scores. This avoids a distinct count over all rows.
    """
    daily_scores = scores.groupBy("date").agg(
        avg("fear_greed").alias("fear_greed"), F.count("*").alias("copies")
    )
    # Safe to broadcast: one row per scored day.
    scored_bars = add_market_health(
        prices.join(broadcast(daily_scores), "date", "left")
    ).fillna({"copies": 1})
    return aggregate_daily_metrics(scored_bars, by=["copies"]).select(
        "date",
        (col("row_count") * col("copies")).alias("row_count"),
        col("row_count").alias("symbol_count"),
        "mean_health",
        (col("total_volume") * col("copies")).alias("total_volume"),
        "mean_volatility",
    )


def daily_health(combined: DataFrame) -> DataFrame:
    """Return the unweighted mean market health per day."""
    return aggregate_daily_metrics(combined).select("date", "mean_health").dropna()


def daily_volume(combined: DataFrame) -> DataFrame:
    """Return the total traded notional per day."""
    return aggregate_daily_metrics(combined).select("date", "total_volume")


def daily_volatility(combined: DataFrame) -> DataFrame:
    """Return the mean volatility per day, dropping days where it is null."""
    return aggregate_daily_metrics(combined).select("date", "mean_volatility").dropna()


def kpi_health(
    combined: DataFrame, momentum_days: int = DEFAULT_MOMENTUM_DAYS
) -> DataFrame:
    """Return the latest daily health and its change, looking back one observation per week of ``momentum_days``."""
    kpi = compute_pct_change(
        daily_health(combined), "mean_health", max(momentum_days // 7, 1)
    )
    return kpi.withColumn("caption", format_compact_number(col("value"), "$"))


def kpi_volatility(
    combined: DataFrame, periods: int = TILE_CHANGE_PERIODS
) -> DataFrame:
    """Return the latest daily volatility as a percentage, and its percent change."""
    volatility_pct = daily_volatility(combined).withColumn(
        "mean_volatility", col("mean_volatility") * 100
    )
    return compute_pct_change(volatility_pct, "mean_volatility", periods).withColumn(
        "caption", format_percent(col("value"))
    )


def kpi_volume(combined: DataFrame, periods: int = TILE_CHANGE_PERIODS) -> DataFrame:
    """Return the latest daily notional and its percent change."""
    kpi = compute_pct_change(daily_volume(combined), "total_volume", periods)
    return kpi.withColumn("caption", format_compact_number(col("value"), "$"))


def driver_series(
    combined: DataFrame, metrics: Sequence[str] = DRIVER_METRICS
) -> DataFrame:
    """Unpivot ``metrics`` to long format, with one row per input row and metric. Null values are kept."""
    value_columns = [col(metric).cast("double").alias(metric) for metric in metrics]
    return combined.unpivot(["symbol", "date"], value_columns, "metric", "value")


def daily_movers(prices: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` gainers and losers. Each task applies the limit before the shuffle."""
    returns = col("returns")
    side = when(returns > 0, "gainer").otherwise("loser")
    rank = row_number().over(
        Window.partitionBy("date", "side").orderBy(F.abs(returns).desc(), "symbol")
    )
    ranked = (
        prices.filter(returns != 0)
        .withColumn("side", side)
        .withColumn("position", rank)
    )
    return ranked.filter(col("position") <= count).select(
        "date", "side", "position", "symbol", "returns"
    )


def compute_market_returns(prices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the exact daily median return as ``market_return``, plus ``extra_aggs``. Scans ``prices`` repeatedly."""
    return aggregate_with_median(
        prices.dropna(subset=["returns"]),
        ["date"],
        "returns",
        "market_return",
        *extra_aggs
    )


def compute_liquidity_concentration(bars: DataFrame) -> DataFrame:
    """Compute each day's top-symbol volume share and the minimum number of symbols covering 90% of volume.

    Rows are range-partitioned into blocks by descending volume. Block totals identify the block that crosses
    the threshold, and only that block needs a row-level running sum, so no task has to hold a whole day.
    """
    volume = col("volume")
    volume_desc_order = [volume.desc(), col("symbol")]
    blocks = with_range_block_id(
        bars.filter(volume > 0).select("date", "symbol", volume),
        ["date", *volume_desc_order],
    )
    block_totals = blocks.groupBy("date", "block").agg(
        F.count("*").alias("bars"),
        F.sum(volume).alias("traded"),
        F.min(struct((-volume).alias("minus_volume"), "symbol")).alias("top"),
    )

    day_window = Window.partitionBy("date")
    preceding_window = day_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_stats = block_totals.select(
        "date",
        "block",
        "traded",
        F.sum("bars").over(day_window).alias("symbol_count"),
        F.sum("traded").over(day_window).alias("total_volume"),
        F.min("top").over(day_window).alias("top"),
        zeroifnull(F.sum("bars").over(preceding_window)).alias("bars_before"),
        zeroifnull(F.sum("traded").over(preceding_window)).alias("traded_before"),
    ).withColumn("missing", expr("total_volume - total_volume div 10 - traded_before"))
    # Safe to broadcast: only one block per day crosses the threshold.
    threshold_blocks = broadcast(
        block_stats.filter(col("missing").between(1, col("traded")))
    )

    running_volume = F.sum(volume).over(
        day_window.orderBy(volume_desc_order).rowsBetween(Window.unboundedPreceding, 0)
    )
    threshold_rows = blocks.join(threshold_blocks, ["date", "block"]).withColumn(
        "needed", running_volume - volume < col("missing")
    )
    return threshold_rows.groupBy(
        "date",
        "symbol_count",
        "total_volume",
        col("top.symbol").alias("top_symbol"),
        (-col("top.minus_volume") / col("total_volume")).alias("top_share"),
    ).agg((F.max("bars_before") + count_if("needed")).alias("symbols_for_90"))
