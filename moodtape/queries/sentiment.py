"""Queries on sentiment scores and their relationship to market data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtape.functions import labels
from moodtape.operators import regimes, scores, sentiment
from moodtape.queries.inputs import QueryInputs
from moodtape.sources.sentiment_answers import get_daily_scores, get_latest_scores


def sentiment_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each score with its chart band, its regime and a flag for the default lookback window."""
    return sentiment.build_sentiment_series(QueryInputs(spark, folder).scores)


def sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest score, its percent change and regime, and the mean score over the default lookback."""
    return sentiment.sentiment_summary(QueryInputs(spark, folder).recent_scores)


def kpi_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sentiment KPI: the latest score and its percent change within the default lookback."""
    return sentiment.kpi_sentiment(QueryInputs(spark, folder).recent_scores)


def sentiment_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Label each combined row with its sentiment regime, or null if its date has no score."""
    regime = labels.sentiment_regime(col("fear_greed")).alias("regime")
    return QueryInputs(spark, folder).combined.select(
        "symbol", "date", "fear_greed", regime
    )


def sentiment_band(spark: SparkSession, folder: str) -> DataFrame:
    """Label each score in the archived payloads with its chart band, or null if it is out of range."""
    band = labels.sentiment_band(col("fear_greed")).alias("band")
    return get_daily_scores(QueryInputs(spark, folder).sentiment_payloads).select(
        "payload_id", "date", "fear_greed", band
    )


def join_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Left join all bars, including untracked symbols, to every score with the same date."""
    inputs = QueryInputs(spark, folder)
    return scores.join_sentiment(inputs.bars, inputs.scores)


def sentiment_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recent close with its stored score and the matching score from the sentiment series."""
    inputs = QueryInputs(spark, folder)
    return sentiment.sentiment_overlay(inputs.recent, inputs.recent_scores)


def sentiment_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points for the sentiment vs. price chart."""
    return sentiment.select_sentiment_price_points(sentiment_overlay(spark, folder))


def sentiment_price_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between recent closes and sentiment, pooled across all symbols."""
    return sentiment.compute_sentiment_price_corr(sentiment_overlay(spark, folder))


def price_sentiment_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's recent closes and the sentiment scores as time series in long format."""
    return sentiment.build_price_sentiment_series(
        sentiment_overlay(spark, folder), QueryInputs(spark, folder).recent_scores
    )


def symbol_sentiment_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of each symbol's close, volume and volatility with sentiment."""
    inputs = QueryInputs(spark, folder)
    return sentiment.compute_symbol_sentiment_corr(inputs.featured_bars, inputs.scores)


def rolling_sentiment_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 30-day rolling correlation between each symbol's close and sentiment."""
    inputs = QueryInputs(spark, folder)
    return sentiment.compute_rolling_sentiment_corr(inputs.bars, inputs.scores)


def sentiment_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each symbol's returns and sentiment at lags of -7 to 7 days."""
    inputs = QueryInputs(spark, folder)
    return sentiment.compute_sentiment_lead_lag(inputs.featured_bars, inputs.scores)


def sentiment_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Join each bar to the latest score as of its landing time, to avoid look-ahead bias in backtests."""
    inputs = QueryInputs(spark, folder)
    return sentiment.sentiment_as_known(
        inputs.price_bars, get_latest_scores(inputs.sentiment_payloads)
    )


def regime_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate next-day returns by sentiment regime."""
    inputs = QueryInputs(spark, folder)
    return regimes.compute_regime_performance(inputs.featured_bars, inputs.scores)


def regime_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run of consecutive days in the same regime, with the median return across symbols."""
    inputs = QueryInputs(spark, folder)
    return regimes.regime_episodes(inputs.bars, inputs.scores)


def sentiment_price_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sample of closes, stratified by regime and small enough to plot."""
    inputs = QueryInputs(spark, folder)
    return regimes.sentiment_price_sample(inputs.bars, inputs.scores)
