"""Ingestion queries that parse raw API responses and landed files into typed bars and sentiment scores."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import bars, scope, validation
from moodtape.plans import intake
from moodtape.queries.inputs import QueryInputs
from moodtape.schemas import BAR_KEY, OHLCV_COLUMNS, SENTIMENT_INDEX
from moodtape.sources import bar_files, price_answers
from moodtape.sources.scratch import create_scratch_folder


def fetch_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Land the bars of successful price requests and return each request's outcome after up to three attempts."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    intake.fetch_prices(store, inputs.price_downloads)
    return store.read(intake.REQUEST_OUTCOMES)


def parse_price_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw price responses with varying headers into typed bars, quarantining malformed lines."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    intake.parse_downloads(store, inputs.price_downloads)
    return store.read(intake.DOWNLOADED_BARS)


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw bars as CSV, JSON and Parquet files, then read the tracked symbols back as one DataFrame."""
    inputs = QueryInputs(spark, folder)
    landing_dir = create_scratch_folder(spark, "landing")
    format_dirs = {
        file_format: landing_dir / file_format
        for file_format in bar_files.FORMAT_OPTIONS
    }
    bar_files.write_bar_files(inputs.price_bars, format_dirs)
    return bar_files.read_prices(spark, format_dirs, inputs.tracked_symbols).select(
        "seq", *BAR_KEY, *OHLCV_COLUMNS
    )


def read_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Extract dates and scores from valid sentiment payloads, quarantining invalid payloads in full."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    intake.unpack_payloads(store, inputs.sentiment_payloads)
    return store.read(intake.PAYLOAD_SCORES)


def normalize_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sentiment history as dates and integer scores, quarantining malformed records."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    intake.load_sentiment(store, inputs.sentiment_feed)
    return store.read(SENTIMENT_INDEX)


def validate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw bars into valid and invalid, and return the invalid ones with their failure reasons."""
    inputs = QueryInputs(spark, folder)
    store = inputs.empty_store()
    intake.validate_bars(store, inputs.price_bars)
    return bars.normalize_prices(store.read(intake.FAULTY_BARS)).select(
        "seq", *BAR_KEY, "reasons"
    )


def dedup_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first record per symbol and date, with counts of records received and distinct versions."""
    return bars.dedup_prices(QueryInputs(spark, folder).price_bars)


def reconcile_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored bars with the latest source responses and return those that are missing or revised."""
    inputs = QueryInputs(spark, folder)
    return validation.reconcile_downloads(
        price_answers.parse_price_downloads(inputs.price_downloads), inputs.bars
    )


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Cast raw bar timestamps to dates and replace non-finite prices with null."""
    return bars.normalize_prices(QueryInputs(spark, folder).price_bars)


def union_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Union the landed bars with later updates and normalize the result."""
    inputs = QueryInputs(spark, folder)
    return bars.normalize_prices(
        bars.union_prices(inputs.price_bars, inputs.price_updates)
    )


def filter_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full history of the tracked symbols, including bars before the start date."""
    inputs = QueryInputs(spark, folder)
    return scope.filter_symbols(inputs.bars, inputs.tracked_symbols)


def require_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars that a refresh would load. Raise if there are none."""
    return validation.require_rows(
        QueryInputs(spark, folder).tracked_bars, "bars of tracked symbols"
    )


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Drop bars with a null in any OHLCV column."""
    return scope.drop_missing(QueryInputs(spark, folder).bars, OHLCV_COLUMNS)
