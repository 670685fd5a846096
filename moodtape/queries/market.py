"""Market-wide aggregate and KPI queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtape.functions import text
from moodtape.operators import correlation, market, scope, series
from moodtape.queries.inputs import QueryInputs
from moodtape.schemas import BAR_KEY


def daily_market_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily market health, traded notional and volatility over the full history."""
    inputs = QueryInputs(spark, folder)
    return market.compute_daily_market_series(inputs.prices, inputs.scores)


def daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean market health per day over the default lookback window."""
    return market.daily_health(QueryInputs(spark, folder).recent)


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return total traded notional per day over the default lookback window."""
    return market.daily_volume(QueryInputs(spark, folder).recent)


def daily_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean volatility per day over the default lookback window."""
    return market.daily_volatility(QueryInputs(spark, folder).recent)


def kpi_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market-wide health KPI."""
    return market.kpi_health(QueryInputs(spark, folder).recent)


def kpi_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market-wide volatility KPI."""
    return market.kpi_volatility(QueryInputs(spark, folder).recent)


def kpi_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market-wide traded notional KPI."""
    return market.kpi_volume(QueryInputs(spark, folder).recent)


def driver_series(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot close, volume, volatility and market health to long format over the default lookback window."""
    return market.driver_series(QueryInputs(spark, folder).recent)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise correlations of the seven metrics across all symbols and dates."""
    return correlation.correlation_matrix(QueryInputs(spark, folder).combined)


def daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and top ten losers per day."""
    return market.daily_movers(QueryInputs(spark, folder).featured_bars)


def liquidity_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each day's traded notional is in the most traded assets."""
    return market.compute_liquidity_concentration(QueryInputs(spark, folder).bars)


def filter_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the combined table to the dashboard's default lookback window."""
    return scope.filter_lookback(QueryInputs(spark, folder).combined)


def market_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market health score with its volume, volatility and sentiment inputs."""
    return QueryInputs(spark, folder).combined.select(
        *BAR_KEY, "volume", "volatility", "fear_greed", "market_health"
    )


def chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the combined table by date, symbol and sentiment score."""
    return series.sort_chronologically(QueryInputs(spark, folder).combined)


def compact_number(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily traded notional with a compact currency label."""
    daily_volume_df = market.daily_volume(QueryInputs(spark, folder).combined)
    return daily_volume_df.withColumn(
        "label", text.format_compact_number(col("total_volume"), "$")
    )
