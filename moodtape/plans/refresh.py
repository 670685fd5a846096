"""Full refresh of the price, sentiment and combined tables."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodtape import schemas
from moodtape.distributed.sieve import KeyBloomFilter
from moodtape.operators.bars import (
    HISTORY_START,
    DateLike,
    get_first_bars_by_symbol,
    is_on_or_after,
    filter_tracked_bars,
)
from moodtape.operators.coverage import missing_symbols
from moodtape.operators.features import add_features
from moodtape.operators.marks import symbol_marks
from moodtape.operators.scope import filter_symbols
from moodtape.operators.scores import (
    build_combined_metrics,
    normalize_sentiment,
    get_rejected_scores,
)
from moodtape.operators.validation import negative_counts, null_profile, require_rows
from moodtape.plans.intake import INVALID_PAYLOADS, REQUEST_OUTCOMES, UNREADABLE_SCORES
from moodtape.schemas import (
    BAR_KEY,
    OHLCV_COLUMNS,
    COMBINED_METRICS,
    PRICE_DATA,
    SENTIMENT_INDEX,
    SYMBOL_MARKS,
    Table,
)
from moodtape.sources.bar_files import read_bar_files_permissive
from moodtape.sources.price_answers import (
    filter_accepted_downloads,
    parse_price_downloads,
    add_request_outcomes,
    resolve_requests,
)
from moodtape.sources.scratch import materialize, scratch_scope
from moodtape.sources.sentiment_answers import (
    get_invalid_payloads,
    get_latest_full_history,
    read_numbered_payload_files,
)
from moodtape.sources.store import Change, JobProgress, Store

UNDATED_BARS = Table("undated_bars", schemas.LANDED_BARS_SCHEMA)
UNREADABLE_LINES = Table("unreadable_lines", "file string, line string")
MISSING_SYMBOLS = Table(
    "missing_symbols", "symbol string, entries bigint, reason string"
)
NULL_PROFILE = Table(
    "null_profile",
    "table_name string, column_name string, row_count bigint, null_count bigint",
)
NEGATIVE_COUNTS = Table(
    "negative_counts", "negative_closes bigint, negative_volumes bigint"
)

log = logging.getLogger(__name__)


class MarketTables(NamedTuple):
    """DataFrames for the three market tables, whether or not they have been written."""

    price_data: DataFrame
    sentiment_index: DataFrame
    combined_metrics: DataFrame


def derive_prices(
    bars: DataFrame, tracked: DataFrame, start: DateLike = HISTORY_START
) -> DataFrame:
    """Build ``price_data`` from bars that are already deduplicated by symbol and date."""
    return add_features(
        filter_tracked_bars(bars.select(*BAR_KEY, *OHLCV_COLUMNS), tracked, start)
    )


def build_prices_from_landed(
    landed_bars: DataFrame,
    tracked: DataFrame,
    start: DateLike = HISTORY_START,
    arrival: Sequence[str] = ("seq",),
) -> DataFrame:
    """Build ``price_data`` from landed bars, keeping the first to arrive for each symbol and date.

    Matches ``derive_prices`` on the deduplicated bars, and shuffles them once however many symbols are tracked.
    """
    candidate_bars = KeyBloomFilter(tracked, ["symbol"]).candidates(
        landed_bars.select(*BAR_KEY, *OHLCV_COLUMNS, *arrival)
    )
    bars = (
        get_first_bars_by_symbol(candidate_bars, arrival)
        .drop(*arrival)
        .filter(is_on_or_after("date", start))
    )
    return filter_symbols(add_features(bars), tracked, gathered=True)


def overwrite_market_tables(
    change: Change, prices: DataFrame, scores: DataFrame
) -> MarketTables:
    """Overwrite the market tables. The combined table is built from the other two's files to avoid a second shuffle."""
    pending_writes = change.replace(PRICE_DATA, prices, in_place=True), change.replace(
        SENTIMENT_INDEX, scores
    )
    prices, scores = (write.result() for write in pending_writes)
    change.replace(SYMBOL_MARKS, symbol_marks(prices))
    combined_write = change.replace(
        COMBINED_METRICS, build_combined_metrics(prices, scores), in_place=True
    )
    return MarketTables(prices, scores, combined_write.result())


def full_refresh(
    store: Store,
    landed_bars: DataFrame,
    sentiment_feed: DataFrame,
    tracked: DataFrame,
    start: DateLike = HISTORY_START,
    progress: JobProgress | None = None,
) -> None:
    """Overwrite the three market tables from landed bars and the sentiment feed.

    Undated bars and unparseable scores go to quarantine tables; tracked symbols without bars, null
    counts and negative value counts go to report tables. Raises ``EmptyInputError`` before writing any
    table if there is nothing to load.
    """
    scores = normalize_sentiment(sentiment_feed)
    with scratch_scope():
        missing_symbols_df = _validate_input(landed_bars, scores, tracked, start)
        with store.change(progress) as change:
            change.replace(UNDATED_BARS, landed_bars.filter(col("date").isNull()))
            change.replace(UNREADABLE_SCORES, get_rejected_scores(sentiment_feed))
            change.replace(MISSING_SYMBOLS, missing_symbols_df)
            _write_data_profile(
                change,
                overwrite_market_tables(
                    change,
                    build_prices_from_landed(landed_bars, tracked, start),
                    scores,
                ),
            )


def refresh_from_responses(
    store: Store,
    downloads: DataFrame,
    payloads: DataFrame,
    tracked: DataFrame,
    start: DateLike = HISTORY_START,
) -> None:
    """Run a full refresh from raw API responses.

    Uses each request's accepted download and the latest valid sentiment history. The outcome of
    every request is reported, and invalid sentiment payloads are quarantined.
    """
    requests = resolve_requests(downloads)
    with scratch_scope():
        scores = materialize(get_latest_full_history(payloads))
        parsed_bars = materialize(
            parse_price_downloads(filter_accepted_downloads(downloads, requests))
        )
        missing_symbols_df = _validate_input(parsed_bars, scores, tracked, start)
        prices = build_prices_from_landed(
            parsed_bars, tracked, start, arrival=["download_id", "line_no"]
        )
        with store.change() as change:
            change.replace(
                REQUEST_OUTCOMES, add_request_outcomes(requests, parsed_bars)
            )
            change.replace(INVALID_PAYLOADS, get_invalid_payloads(payloads))
            change.replace(MISSING_SYMBOLS, missing_symbols_df)
            _write_data_profile(change, overwrite_market_tables(change, prices, scores))


def refresh_from_files(
    store: Store,
    bar_folders: Mapping[str, str],
    payload_folder: str,
    tracked: DataFrame,
    start: DateLike = HISTORY_START,
) -> None:
    """Run a full refresh from landed files: bar folders keyed by file format and a folder of numbered sentiment payloads.

    Scores come from the highest-numbered valid payload. Malformed lines, invalid payloads and
    undated bars are quarantined.
    """
    payloads = read_numbered_payload_files(store.spark, payload_folder)
    with scratch_scope():
        scores = materialize(get_latest_full_history(payloads))
        records = materialize(read_bar_files_permissive(store.spark, bar_folders))
        landed_bars = records.filter(col("line").isNull()).drop("file", "line")
        missing_symbols_df = _validate_input(landed_bars, scores, tracked, start)
        with store.change() as change:
            change.replace(UNREADABLE_LINES, records.filter(col("line").isNotNull()))
            change.replace(UNDATED_BARS, landed_bars.filter(col("date").isNull()))
            change.replace(INVALID_PAYLOADS, get_invalid_payloads(payloads))
            change.replace(MISSING_SYMBOLS, missing_symbols_df)
            _write_data_profile(
                change,
                overwrite_market_tables(
                    change,
                    build_prices_from_landed(landed_bars, tracked, start),
                    scores,
                ),
            )


def _validate_input(
    landed_bars: DataFrame, scores: DataFrame, tracked: DataFrame, start: DateLike
) -> DataFrame:
    """Return the tracked symbols with no bars to load. Raise ``EmptyInputError`` if there are no usable scores or bars."""
    require_rows(scores, "readable sentiment scores")
    latest_dates = materialize(
        landed_bars.groupBy("symbol").agg(F.max("date").cast("date").alias("date"))
    )
    require_rows(
        filter_tracked_bars(latest_dates, tracked, start),
        f"bars of tracked symbols since {start}",
    )
    return missing_symbols(latest_dates, tracked, start)


def _write_data_profile(change: Change, tables: MarketTables) -> None:
    change.replace(NULL_PROFILE, null_profile(tables._asdict()))
    negatives = (
        change.replace(NEGATIVE_COUNTS, negative_counts(tables.price_data))
        .result()
        .first()
    )
    if any(negatives):
        log.warning("loading %d negative closes and %d negative volumes", *negatives)
