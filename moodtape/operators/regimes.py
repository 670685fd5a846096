"""Market performance by sentiment regime, using each day's maximum score."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    lit,
    max_by,
    min_by,
    row_number,
    xxhash64,
    zeroifnull,
)

from moodtape.distributed.median import aggregate_with_median
from moodtape.functions.labels import sentiment_regime
from moodtape.functions.numeric import percent_change
from moodtape.operators.scores import get_daily_max_scores
from moodtape.sources.scratch import materialize


def classify_daily_regimes(scores: DataFrame) -> DataFrame:
    """Label each scored day with its regime. The result has one row per day, so it is safe to broadcast."""
    return get_daily_max_scores(scores).withColumn(
        "regime", sentiment_regime(col("fear_greed"))
    )


def compute_regime_performance(prices: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate next-day returns by regime across all symbols."""
    returns = col("returns")
    lagged_regimes = classify_daily_regimes(scores).select(
        date_add("date", 1).alias("date"), "regime"
    )
    next_day_returns = (
        prices.filter(returns.isNotNull())
        .join(broadcast(lagged_regimes), "date")
        .select("regime", returns)
    )
    performance = aggregate_with_median(
        materialize(next_day_returns),
        ["regime"],
        "returns",
        "median_return",
        count("*").alias("bar_count"),
        avg(returns).alias("mean_return"),
        avg((returns > 0).cast("int")).alias("up_share"),
    )
    return performance.select(
        "regime", "bar_count", "mean_return", "median_return", "up_share"
    )


def regime_episodes(bars: DataFrame, scores: DataFrame) -> DataFrame:
    """Find runs of consecutive days in one regime, with the median return of symbols traded at least twice in each."""
    episode_days = _add_episode_start_date(scores)
    symbol_returns = (
        bars.filter(col("close") > 0)
        .join(broadcast(episode_days.select("date", "start_date")), "date")
        .groupBy("start_date", "symbol")
        .agg(
            count("*").alias("bars"),
            percent_change(max_by("close", "date"), min_by("close", "date")).alias(
                "move"
            ),
        )
        .filter(col("bars") >= 2)
        .select("start_date", "move")
    )
    median_returns = aggregate_with_median(
        materialize(symbol_returns),
        ["start_date"],
        "move",
        "median_return",
        count("*").alias("symbols"),
    )
    episodes = episode_days.groupBy("start_date", "regime").agg(
        F.max("date").alias("end_date"), avg("fear_greed").alias("mean_score")
    )
    symbol_count = zeroifnull("symbols").alias("symbol_count")
    return episodes.join(median_returns, "start_date", "left").select(
        "start_date", "end_date", "regime", "mean_score", symbol_count, "median_return"
    )


def sentiment_price_sample(
    bars: DataFrame, scores: DataFrame, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of up to ``size`` closes per regime.

    Rows are ranked by a seeded hash of symbol and date, and those with the lowest hashes are kept.
    Each task applies the limit before the shuffle.
    """
    scored_bars = bars.filter(col("close").isNotNull()).join(
        broadcast(classify_daily_regimes(scores)), "date"
    )
    points = scored_bars.select("symbol", "date", "regime", "fear_greed", "close")
    regime_counts = broadcast(
        points.groupBy("regime").agg(count("*").alias("regime_points"))
    )
    sample_hash = xxhash64(lit(seed), "symbol", "date")
    rank = row_number().over(
        Window.partitionBy("regime").orderBy(sample_hash, "symbol", "date")
    )
    sampled = points.withColumn("place", rank).filter(col("place") <= size)
    return sampled.join(regime_counts, "regime").select(
        *points.columns, "regime_points"
    )


def _add_episode_start_date(scores: DataFrame) -> DataFrame:
    """Add each scored day's episode ``start_date``. Gaps and islands: date minus rank is constant within an episode."""
    rank = row_number().over(Window.partitionBy("regime").orderBy("date"))
    episode_days = classify_daily_regimes(scores).withColumn(
        "spell", date_sub("date", rank)
    )
    return episode_days.withColumn(
        "start_date", F.min("date").over(Window.partitionBy("regime", "spell"))
    )
