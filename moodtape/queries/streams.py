"""Queries that run each streaming job by replaying a full archived feed in arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodtape.plans.alerts import ALERT_OUTBOX
from moodtape.queries.inputs import QueryInputs
from moodtape.schemas import COMBINED_METRICS, SENTIMENT_INDEX
from moodtape.streaming import liquidity, monitors, prices, sentiment
from moodtape.streaming.replay import REPLAY_BATCH_COUNT, Archive, replay


def stream_refresh(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Update the combined table as bar files land, recomputing rows affected by late-arriving bars."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    store.replace(SENTIMENT_INDEX, inputs.scores)
    job = partial(prices.stream_refresh, store, tracked=inputs.tracked_symbols)
    replay([Archive(inputs.price_bars, "seq")], job, waves=waves)
    return store.read_or_empty(COMBINED_METRICS)


def stream_append_features(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Emit returns, volatility and volume change once for each new bar as it arrives."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    replay(
        [Archive(inputs.price_bars, "seq")],
        partial(prices.stream_append_features, store),
        waves=waves,
    )
    return store.read_or_empty(prices.BAR_FEATURES).drop("volume")


def stream_volatility_alerts(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Emit an alert per watchlist when a symbol's volatility crosses the 10% threshold in either direction."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    job = partial(prices.stream_volatility_alerts, store, watchlists=inputs.watchlists)
    replay([Archive(inputs.price_bars, "seq")], job, waves=waves)
    return store.read_or_empty(prices.VOLATILITY_ALERTS)


def stream_latest_quotes(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Stream the price updates and return the latest bar for each symbol."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    prices.seed_latest_quotes(store, inputs.price_bars)
    replay(
        [Archive(inputs.price_updates, "seq")],
        partial(prices.stream_latest_quotes, store),
        waves=waves,
    )
    return store.read(prices.LATEST_QUOTES)


def stream_daily_liquidity(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Aggregate the daily symbol count and total volume, excluding late-arriving bars."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    replay(
        [Archive(inputs.price_bars, "landed_at")],
        partial(liquidity.stream_daily_liquidity, store),
        waves=waves,
    )
    return store.read_or_empty(liquidity.DAILY_LIQUIDITY)


def stream_sentiment_index(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Stream the sentiment payloads and return the first and latest score for each date."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    jobs = partial(sentiment.stream_sentiment_index, store), partial(
        sentiment.stream_payload_quarantine, store
    )
    replay([Archive(inputs.sentiment_payloads, "fetched_at")], *jobs, waves=waves)
    return store.read_or_empty(sentiment.SCORE_READINGS)


def stream_bar_sentiment(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Join the bar stream to the sentiment stream, regardless of which side arrives first."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    archives = [
        Archive(inputs.price_bars, "landed_at"),
        Archive(inputs.sentiment_payloads, "fetched_at"),
    ]
    replay(archives, partial(sentiment.stream_bar_sentiment, store), waves=waves)
    return sentiment.bar_sentiment(store)


def stream_feed_silences(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Detect gaps of 72 hours or more in each symbol's feed."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    replay(
        [Archive(inputs.price_bars, "landed_at")],
        partial(monitors.stream_feed_silences, store),
        waves=waves,
    )
    return monitors.find_feed_gaps(store)


def stream_audit_alerts(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Stream the audit log and emit one alert per failed check, labeled new or ongoing."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    replay(
        [Archive(inputs.audit_log, "timestamp")],
        partial(monitors.stream_audit_alerts, store),
        waves=waves,
    )
    return store.read_or_empty(ALERT_OUTBOX)


def stream_landing_quality(
    spark: SparkSession, folder: str, waves: int = REPLAY_BATCH_COUNT
) -> DataFrame:
    """Count the rows received per landing date and how many have missing or negative values."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    replay(
        [Archive(inputs.price_bars, "landed_at")],
        partial(monitors.stream_landing_quality, store),
        waves=waves,
    )
    return store.read_or_empty(monitors.LANDING_QUALITY)
