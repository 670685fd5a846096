"""Dashboard queries computed for each saved watchlist."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.models import portfolios
from moodtape.operators import briefing, comovement, watchlists
from moodtape.plans import reports
from moodtape.queries.inputs import QueryInputs
from moodtape.schemas import COMBINED_METRICS, SENTIMENT_INDEX


def executive_briefing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four headline KPIs and their percent changes for each watchlist."""
    inputs = QueryInputs(spark, folder)
    return reports.write_executive_briefing(inputs.dashboard_store(), inputs.watchlists)


def market_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-metric correlation matrix for each watchlist."""
    inputs = QueryInputs(spark, folder)
    return reports.write_market_drivers(inputs.dashboard_store(), inputs.watchlists)


def sentiment_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize sentiment over each watchlist's lookback, including its correlation with the watchlist's prices."""
    inputs = QueryInputs(spark, folder)
    return reports.write_sentiment_flow(inputs.dashboard_store(), inputs.watchlists)


def briefing_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Format each watchlist's KPI values and changes as display text."""
    inputs = QueryInputs(spark, folder)
    store = inputs.dashboard_store()
    return briefing.briefing_captions(
        store.read(COMBINED_METRICS), store.read(SENTIMENT_INDEX), inputs.watchlists
    )


def watchlist_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each watchlist symbol, with its recent volatility and momentum."""
    inputs = QueryInputs(spark, folder)
    return reports.write_watchlist_scorecard(
        inputs.dashboard_store(), inputs.watchlists
    )


def watchlist_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the asset and sentiment time series for each watchlist's charts."""
    inputs = QueryInputs(spark, folder)
    return reports.write_watchlist_trends(inputs.dashboard_store(), inputs.watchlists)


def watchlist_min_risk_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each watchlist's historical minimum-risk weights, and its risk under those and under equal weights."""
    inputs = QueryInputs(spark, folder)
    return portfolios.min_risk_weights(inputs.featured_bars, inputs.watchlists)


def watchlist_stress_test(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each watchlist's loss on each of the market's ten worst days."""
    inputs = QueryInputs(spark, folder)
    return portfolios.stress_test(inputs.featured_bars, inputs.watchlists)


def scope_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the symbols and records in scope for each watchlist."""
    inputs = QueryInputs(spark, folder)
    return watchlists.scope_counts(inputs.combined, inputs.watchlists)


def default_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symbols selected by default for each watchlist."""
    inputs = QueryInputs(spark, folder)
    return watchlists.default_symbols(inputs.tracked_bars, inputs.watchlists)


def watchlist_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily mean market health and total volume for each watchlist over its own lookback."""
    inputs = QueryInputs(spark, folder)
    return watchlists.watchlist_trajectory(inputs.combined, inputs.watchlists)


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the symbols in each watchlist by momentum."""
    inputs = QueryInputs(spark, folder)
    return watchlists.top_movers(inputs.tracked_bars, inputs.watchlists)


def watchlist_tail_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each watchlist's historical one-day value at risk and expected shortfall at the 95% level."""
    inputs = QueryInputs(spark, folder)
    return watchlists.watchlist_tail_risk(inputs.featured_bars, inputs.watchlists)


def watchlist_pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of recent returns for each pair of symbols that share a watchlist."""
    inputs = QueryInputs(spark, folder)
    return comovement.watchlist_pair_correlation(
        inputs.featured_bars, inputs.watchlists
    )


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into connected components, using highly correlated watchlist pairs as edges."""
    inputs = QueryInputs(spark, folder)
    return comovement.comovement_groups(inputs.featured_bars, inputs.watchlists)
