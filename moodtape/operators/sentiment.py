"""Sentiment KPIs and correlations between sentiment and prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    covar_pop,
    date_add,
    datediff,
    explode,
    get,
    lit,
    map_from_entries,
    regr_count,
    sequence,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from moodtape.distributed.ordering import with_preceding_value
from moodtape.distributed.salting import HotKeys
from moodtape.functions.labels import sentiment_band, sentiment_regime
from moodtape.functions.numeric import clamp
from moodtape.functions.stats import pearson
from moodtape.operators.bars import get_first_bars
from moodtape.operators.scope import DEFAULT_LOOKBACK_DAYS, latest_date
from moodtape.operators.scores import (
    get_daily_max_scores,
    join_daily_score,
    join_sentiment,
)
from moodtape.operators.series import compute_pct_change

# Lookback, in observations, for the change shown on the sentiment KPI tile.
SENTIMENT_CHANGE_PERIODS = 7
SENTIMENT_SERIES_NAME = "Fear & Greed"


def build_sentiment_series(
    scores: DataFrame, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Label each score with its regime and band, and flag those within ``days`` of the latest date."""
    score = col("fear_greed")
    in_lookback = datediff(latest_date(scores), "date") <= days
    return scores.withColumns(
        {
            "regime": sentiment_regime(score),
            "band": sentiment_band(score),
            "in_lookback": in_lookback,
        }
    )


def kpi_sentiment(
    series: DataFrame, periods: int = SENTIMENT_CHANGE_PERIODS
) -> DataFrame:
    """Return the latest score in ``series`` and its percent change."""
    caption = concat(col("value").cast("string"), lit("/100"))
    return compute_pct_change(series, "fear_greed", periods).withColumn(
        "caption", caption
    )


def sentiment_summary(series: DataFrame) -> DataFrame:
    """Return a single row with the latest score, mean score, percent change and current regime."""
    return kpi_sentiment(series).select(
        col("value").alias("latest_score"),
        series.agg(avg("fear_greed")).scalar().alias("mean_score"),
        "change_pct",
        sentiment_regime(col("value")).alias("regime"),
    )


def sentiment_overlay(combined: DataFrame, series: DataFrame) -> DataFrame:
    """Left-join each close and stored score to every ``series`` score for the same date."""
    overlay = join_sentiment(combined, series, "fear_greed_sentiment")
    return overlay.select(
        "symbol", "date", "close", "fear_greed", "fear_greed_sentiment"
    )


def select_sentiment_price_points(overlay: DataFrame) -> DataFrame:
    """Select the data points for the sentiment vs. price view."""
    return overlay.select("symbol", "fear_greed", "close")


def compute_sentiment_price_corr(overlay: DataFrame) -> DataFrame:
    """Compute a single correlation between close and the stored score across all symbols."""
    close, score = col("close"), col("fear_greed")
    return overlay.agg(
        regr_count(close, score).alias("pair_count"),
        pearson(close, score).alias("corr"),
    )


def build_price_sentiment_series(overlay: DataFrame, series: DataFrame) -> DataFrame:
    """Union each symbol's closes with the sentiment scores as named time series in long format."""
    prices = overlay.select(
        concat("symbol", lit(" price")).alias("series"),
        "date",
        col("close").alias("value"),
    )
    return prices.union(
        series.select(
            lit(SENTIMENT_SERIES_NAME), "date", col("fear_greed").cast("double")
        )
    )


def compute_symbol_sentiment_corr(prices: DataFrame, scores: DataFrame) -> DataFrame:
    """Correlate the daily score with each symbol's close, volume and volatility."""
    score = col("fear_greed")
    return (
        join_daily_score(prices, scores)
        .groupBy("symbol")
        .agg(
            count(score).alias("scored_bars"),
            *(
                pearson(col(name), score).alias(f"{name}_corr")
                for name in ("close", "volume", "volatility")
            ),
        )
    )


def compute_rolling_sentiment_corr(
    bars: DataFrame, scores: DataFrame, days: int = 30, min_pairs: int = 10
) -> DataFrame:
    """Compute the rolling correlation of close and score over each bar's date and the preceding ``days``."""
    x, y = col("x"), col("y")
    pairs = join_daily_score(bars, scores).select(
        "symbol",
        "date",
        when(col("fear_greed").isNotNull(), col("close")).alias("x"),
        when(col("close").isNotNull(), col("fear_greed").cast("double")).alias("y"),
    )
    window = (
        Window.partitionBy("symbol").orderBy(unix_date("date")).rangeBetween(-days, 0)
    )
    # Windows never merge partial aggregates, so a constant column has a standard deviation of exactly 0.
    corr = try_divide(
        covar_pop(x, y).over(window),
        stddev_pop(x).over(window) * stddev_pop(y).over(window),
    )
    pair_count = count(x).over(window).cast("int").alias("pair_count")
    rolling_stats = pairs.select("symbol", "date", pair_count, corr.alias("corr"))
    return rolling_stats.withColumn(
        "corr", when(col("pair_count") >= min_pairs, clamp(col("corr"), -1.0, 1.0))
    )


def compute_sentiment_lead_lag(
    prices: DataFrame, scores: DataFrame, max_lag: int = 7, min_pairs: int = 30
) -> DataFrame:
    """Correlate returns with the score from ``lag_days`` earlier, per symbol and lag.

    A positive lag means that sentiment leads returns. Each bar is joined to a single array of all its lagged scores.
    """
    lags = sequence(lit(-max_lag), lit(max_lag))
    exploded_scores = get_daily_max_scores(scores).withColumn("lag_days", explode(lags))
    lag_maps = exploded_scores.groupBy(date_add("date", "lag_days").alias("date")).agg(
        map_from_entries(collect_list(struct("lag_days", "fear_greed"))).alias("by_lag")
    )
    # Safe to broadcast: one row per day.
    lagged_scores = broadcast(
        lag_maps.select("date", transform(lags, _score_at_lag).alias("lagged"))
    )
    pairs = prices.join(lagged_scores, "date", "left").select(
        "symbol", "returns", "lagged", explode(lags).alias("lag_days")
    )
    returns, score = col("returns"), col("score")
    return (
        pairs.withColumn("score", get("lagged", col("lag_days") + max_lag))
        .groupBy("symbol", "lag_days")
        .agg(
            regr_count(returns, score).alias("pair_count"),
            pearson(returns, score, min_pairs).alias("corr"),
        )
    )


def sentiment_as_known(landed: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each bar to the reading from the latest API response fetched at or before the bar first landed.

    ``readings`` comes from ``get_latest_scores``. This as-of join unions the distinct landing times and
    the responses into one timeline, forward-fills the readings, and joins back on the landing time.
    """
    reading = struct("payload_id", "score_date", "fear_greed")
    fetches = readings.groupBy(col("fetched_at").alias("at")).agg(
        F.max(reading).alias("reading")
    )
    landing_times = landed.select(col("landed_at").alias("at")).distinct()
    timeline = fetches.unionByName(landing_times, allowMissingColumns=True)
    timeline = timeline.withColumn("is_landing", col("reading").isNull())
    as_of_readings = with_preceding_value(
        timeline, [], ["at", "is_landing"], "reading", "known"
    ).filter("is_landing")

    # Salt hot keys: a backfill lands many bars with the same timestamp, which skews the join.
    bars = HotKeys(landed, "landed_at").join(
        get_first_bars(landed),
        as_of_readings.select(col("at").alias("landed_at"), "known.*"),
        spread_by=["symbol", "date"],
    )
    age_days = datediff("date", "score_date").alias("age_days")
    return bars.select(
        "symbol", "date", "payload_id", "score_date", "fear_greed", age_days
    )


def _score_at_lag(lag: Column) -> Column:
    return try_element_at("by_lag", lag)
