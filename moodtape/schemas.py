"""Schemas of the landed feeds and of the tables shared by all jobs."""

from dataclasses import dataclass

PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_KEY = ["symbol", "date"]
FEATURE_COLUMNS = ["returns", "volatility", "volume_change"]

_OHLCV_SCHEMA = "open double, high double, low double, close double, volume bigint"

LANDED_BARS_SCHEMA = f"seq bigint, symbol string, date timestamp_ntz, {_OHLCV_SCHEMA}, landed_at timestamp_ntz"
PRICE_DOWNLOADS_SCHEMA = "download_id bigint, run_id bigint, symbol string, requested_at timestamp_ntz, error string, body string"
SENTIMENT_FEED_SCHEMA = "timestamp string, value string"
SENTIMENT_PAYLOADS_SCHEMA = "payload_id bigint, fetched_at timestamp_ntz, record_limit int, status int, body string"
TRACKED_SYMBOLS_SCHEMA = "symbol string, added_at timestamp_ntz, note string"
WATCHLISTS_SCHEMA = "watchlist_id bigint, title string, symbols array<string>, lookback_days int, momentum_days int"

BARS_SCHEMA = f"symbol string, date date, {_OHLCV_SCHEMA}"
SCORES_SCHEMA = "date date, fear_greed int"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    ``key`` lists the columns that an upsert matches on. Large tables are partitioned by the month of ``date``
    (``by_month``) and by symbol (``by_symbol``), so that a job reads and rewrites only the partitions it needs.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    by_month: bool = False
    by_symbol: bool = False


PRICE_DATA = Table(
    "price_data",
    f"{BARS_SCHEMA}, returns double, volatility double, volume_change double",
    key=("symbol", "date"),
    by_month=True,
    by_symbol=True,
)
# Per-symbol high-water marks, updated by every job that writes price_data; see operators.marks.
SYMBOL_MARKS = Table(
    "symbol_marks",
    "symbol string, first_date date, mark date, firm_months array<int>",
    key=("symbol",),
    by_symbol=True,
)
SENTIMENT_INDEX = Table("sentiment_index", SCORES_SCHEMA, key=("date",))
COMBINED_METRICS = Table(
    "combined_metrics",
    f"{PRICE_DATA.schema}, fear_greed int, market_health double",
    key=("symbol", "date"),
    by_month=True,
    by_symbol=True,
)
AUDIT_LOG = Table(
    "audit_log",
    "rule_name string, record_count bigint, issues_found bigint, timestamp timestamp_ntz",
)
DATA_TABLES = (PRICE_DATA, SENTIMENT_INDEX, COMBINED_METRICS)

FEED_SCHEMAS = {
    "price_bars": LANDED_BARS_SCHEMA,
    "price_updates": LANDED_BARS_SCHEMA,
    "price_downloads": PRICE_DOWNLOADS_SCHEMA,
    "sentiment_feed": SENTIMENT_FEED_SCHEMA,
    "sentiment_payloads": SENTIMENT_PAYLOADS_SCHEMA,
    "tracked_symbols": TRACKED_SYMBOLS_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "audit_log": AUDIT_LOG.schema,
}
