"""Queries for approximate aggregations and fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodtape.models import (
    anomalies,
    change_points,
    clipping,
    clusters,
    factors,
    forecasts,
    garch,
    regression,
)
from moodtape.operators import sketches, twins
from moodtape.queries.inputs import HOLDOUT_START, QueryInputs


def approx_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct symbol and bar counts in the raw feed per month, per year and overall."""
    return sketches.approx_active_symbols(QueryInputs(spark, folder).price_bars)


def approx_volatility_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly volatility quantiles as a basis for alert thresholds."""
    return sketches.approx_volatility_quantiles(
        QueryInputs(spark, folder).featured_bars
    )


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find each month's heavy hitters: the symbols with the most records in the landing zone."""
    return sketches.approx_heavy_symbols(QueryInputs(spark, folder).price_bars)


def approx_correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find highly correlated asset pairs across the market, which represent duplicate exposure."""
    return twins.approx_correlated_pairs(QueryInputs(spark, folder).featured_bars)


def clipped_volatility_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sigma-clipping iterations for a three-sigma volatility threshold that is robust to bad prints."""
    return clipping.sigma_clip_threshold(QueryInputs(spark, folder).featured_bars)


def market_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the three common factors that explain the most variance in recent returns."""
    return factors.market_factors(QueryInputs(spark, folder).featured_bars)


def confidence_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress the sentiment score on each asset's returns, volatility and volume."""
    inputs = QueryInputs(spark, folder)
    return regression.confidence_regression(inputs.featured_bars, inputs.scores)


def risk_return_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all assets into four peer groups by risk and return."""
    return clusters.risk_return_clusters(QueryInputs(spark, folder).featured_bars)


def volatility_forecast(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each asset's volatility one week ahead over the holdout period."""
    return forecasts.volatility_forecast(
        QueryInputs(spark, folder).featured_bars, cutoff
    )


def large_move_classifier(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that an asset's next bar moves more than 5%, over the holdout period."""
    return forecasts.large_move_classifier(
        QueryInputs(spark, folder).featured_bars, cutoff
    )


def sentiment_nowcast(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Estimate the daily sentiment score from prices alone, as a fallback when the feed is missing."""
    inputs = QueryInputs(spark, folder)
    return forecasts.sentiment_nowcast(inputs.featured_bars, inputs.scores, cutoff)


def conditional_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model per asset and forecast the next bar's volatility."""
    return garch.conditional_volatility(QueryInputs(spark, folder).featured_bars)


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-asset anomaly scores for each bar to catch bad prints that pass rule-based validation."""
    return anomalies.bar_anomaly_scores(QueryInputs(spark, folder).bars)


def volatility_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the dates on which each asset switches between low- and high-volatility regimes."""
    return change_points.volatility_change_points(
        QueryInputs(spark, folder).featured_bars
    )
