"""Queries for per-asset metrics."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import assets, bars, features, series
from moodtape.queries.inputs import QueryInputs
from moodtape.schemas import BAR_KEY, FEATURE_COLUMNS


def window_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's momentum over 7, 30 and 90 days."""
    return assets.window_return(QueryInputs(spark, folder).bars)


def momentum_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's 30-day momentum as of each historical date."""
    return assets.momentum_history(QueryInputs(spark, folder).bars)


def asset_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30-day return, volatility, health and volume of each recently traded asset."""
    return assets.asset_scorecard(QueryInputs(spark, folder).recent)


def risk_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points for the risk-return chart."""
    return assets.risk_return(asset_scorecard(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest ``combined_metrics`` row with all columns."""
    return series.latest_snapshot(QueryInputs(spark, folder).combined)


def position_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest position, with returns and volatility as percentages."""
    return assets.position_snapshot(QueryInputs(spark, folder).combined)


def format_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest position formatted as report text."""
    return assets.format_snapshot(position_snapshot(spark, folder))


def volume_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest volume, its compact label and its change over five observations."""
    return assets.volume_tiles(QueryInputs(spark, folder).bars)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's maximum drawdown and its recovery date, if any."""
    return assets.max_drawdown(QueryInputs(spark, folder).bars)


def volatility_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars whose volatility is more than three standard deviations above the asset's trailing mean."""
    return assets.volatility_spikes(QueryInputs(spark, folder).featured_bars)


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's beta relative to the market."""
    return assets.market_beta(QueryInputs(spark, folder).featured_bars)


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly and monthly bars for long-range views."""
    return bars.period_bars(QueryInputs(spark, folder).bars)


def unpadded_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns, volatility and volume change without forward-filling nulls."""
    return features.add_features(QueryInputs(spark, folder).bars, pad=False).select(
        *BAR_KEY, *FEATURE_COLUMNS
    )


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's return, forward-filling null closes."""
    return features.add_daily_returns(QueryInputs(spark, folder).bars).select(
        *BAR_KEY, "close", "returns"
    )


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's rolling volatility over the last seven returns."""
    return features.add_rolling_volatility(daily_returns(spark, folder)).select(
        *BAR_KEY, "volatility"
    )


def volume_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's change in volume, forward-filling null volumes."""
    return features.volume_change(QueryInputs(spark, folder).bars).select(
        *BAR_KEY, "volume", "volume_change"
    )


def pct_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest non-null close and its percent change over seven observations."""
    return series.compute_pct_change(
        QueryInputs(spark, folder).bars, "close", by=["symbol"]
    )


def trailing_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's mean volatility over its last seven ``combined_metrics`` rows."""
    return series.compute_trailing_mean(
        QueryInputs(spark, folder).combined, "volatility"
    )


def latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the close of each symbol's latest bar, even if it is null."""
    return series.get_latest_value(
        QueryInputs(spark, folder).bars, "close", by=["symbol"]
    )
