"""Streaming jobs that keep the price tables up to date. Bars must arrive in ``seq`` order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodtape.distributed.salting import HotKeys
from moodtape.operators.bars import (
    HISTORY_START,
    DateLike,
    normalize_dated_bars,
    get_first_bars,
    get_first_bars_by_symbol,
    filter_tracked_bars,
)
from moodtape.operators.features import (
    compute_incremental_features,
    history_tails,
    symbol_date_window,
)
from moodtape.operators.scope import filter_symbols
from moodtape.operators.series import latest_snapshot
from moodtape.operators.watchlist_scopes import (
    WATCHLIST_ID,
    LISTINGS_PER_SLICE,
    explode_watchlists,
)
from moodtape.plans.updates import add_missing_marks, merge_bars
from moodtape.schemas import Table
from moodtape.sources.scratch import materialize
from moodtape.sources.store import Change, Store
from moodtape.streaming.runner import run_batches

BAR_FEATURES = Table(
    "bar_features",
    "symbol string, date date, seq bigint, close double, volume bigint,"
    " returns double, volatility double, volume_change double",
)
_TAIL_SCHEMA = "symbol string, date date, returns double, close double, volume bigint"
FEATURE_TAILS = Table("feature_tails", _TAIL_SCHEMA, key=("symbol",), by_symbol=True)
ALERT_TAILS = Table("alert_tails", _TAIL_SCHEMA, key=("symbol",), by_symbol=True)
ALERT_LEVELS = Table(
    "alert_levels", "symbol string, high boolean", key=("symbol",), by_symbol=True
)
VOLATILITY_ALERTS = Table(
    "volatility_alerts",
    "watchlist_id bigint, symbol string, date date, state string, volatility double",
)
LATEST_QUOTES = Table(
    "latest_quotes", "symbol string, date date, seq bigint, close double, volume bigint"
)

VOLATILITY_ALERT_THRESHOLD = 0.1

_QUOTE_COLUMNS = ["symbol", "date", "seq", "close", "volume"]


def stream_refresh(
    store: Store,
    landed: DataFrame,
    tracked: DataFrame,
    start: DateLike = HISTORY_START,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``price_data`` and ``combined_metrics`` to match a full refresh of all landed bars.

    Scores come from the stored ``sentiment_index``. Late bars are merged regardless of age, and the
    symbol's subsequent rows are recomputed. Duplicate deliveries of a stored bar are ignored.
    """

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        bars_df = filter_tracked_bars(
            get_first_bars_by_symbol(batch_df), tracked, start, gathered=True
        )
        merge_bars(store, change, bars_df, replace=False)

    add_missing_marks(store)
    return run_batches(
        store, "stream_refresh", landed.drop("landed_at"), process_batch, every
    )


def stream_append_features(
    store: Store, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each bar that extends its symbol's history to ``bar_features`` exactly once.

    Written rows are never updated. Duplicate and out-of-order bars are dropped. The state is six rows per symbol.
    """

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        _append_bar_features(
            store,
            change,
            FEATURE_TAILS,
            batch_df,
            lambda df: change.append(BAR_FEATURES, df).result(),
        )

    return run_batches(
        store,
        "stream_append_features",
        landed.select(_QUOTE_COLUMNS),
        process_batch,
        every,
    )


def stream_volatility_alerts(
    store: Store,
    landed: DataFrame,
    watchlists: DataFrame,
    threshold: float = VOLATILITY_ALERT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Emit an alert for each watchlist containing a symbol whose volatility crosses ``threshold`` in either direction.

    Uses the same bars as ``stream_append_features``. Alerts alternate between ``raised`` and ``cleared``,
    are appended to ``volatility_alerts`` and are never updated. Threshold crossings are detected once
    per symbol, and only those rows are joined to the watchlists.
    """
    watchlist_symbols_df = explode_watchlists(watchlists)
    hot_keys = HotKeys(watchlist_symbols_df, "symbol", LISTINGS_PER_SLICE)

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        bars_df = _append_bar_features(
            store, change, ALERT_TAILS, batch_df, materialize
        ).dropna(subset=["volatility"])
        prev_levels_df = store.read_or_empty(ALERT_LEVELS, near=bars_df).select(
            "symbol", col("high").alias("was_high")
        )
        levels_df = bars_df.withColumn("high", col("volatility") > threshold).join(
            prev_levels_df, "symbol", "left"
        )
        was_high = coalesce(
            lag("high").over(symbol_date_window()), "was_high", lit(False)
        )
        crossings_df = materialize(
            levels_df.withColumn("was_high", was_high).filter(
                col("high") != col("was_high")
            )
        )
        change.upsert(
            ALERT_LEVELS, latest_snapshot(crossings_df), replaced=crossings_df
        )
        alerts_df = crossings_df.withColumn(
            "state", when(col("high"), "raised").otherwise("cleared")
        )
        change.append(
            VOLATILITY_ALERTS,
            hot_keys.join(
                watchlist_symbols_df, alerts_df, [WATCHLIST_ID], fans_out=True
            ),
        )

    return run_batches(
        store,
        "stream_volatility_alerts",
        landed.select(_QUOTE_COLUMNS),
        process_batch,
        every,
    )


def seed_latest_quotes(store: Store, landed: DataFrame) -> None:
    """Initialize ``latest_quotes`` with the first delivery for each symbol's latest date."""
    latest_date_lowest_seq = struct("date", bitwise_not("seq"))
    store.replace(
        LATEST_QUOTES,
        _select_quote_per_symbol(normalize_dated_bars(landed), latest_date_lowest_seq),
    )


def stream_latest_quotes(
    store: Store, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert updates into ``latest_quotes`` by symbol, ignoring those dated before the stored quote."""

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        existing_df = store.read_or_empty(LATEST_QUOTES).withColumn(
            "is_update", lit(False)
        )
        candidates_df = existing_df.unionByName(
            batch_df.withColumn("is_update", lit(True))
        )
        change.replace(
            LATEST_QUOTES,
            _select_quote_per_symbol(candidates_df, struct("date", "is_update", "seq")),
        )

    return run_batches(
        store,
        "stream_latest_quotes",
        normalize_dated_bars(updates).select(_QUOTE_COLUMNS),
        process_batch,
        every,
    )


def _append_bar_features(
    store: Store,
    change: Change,
    state_table: Table,
    batch_df: DataFrame,
    write_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute features for the bars that extend a symbol's history, pass them to ``write_fn`` and return its result.

    Only the history tails of the affected symbols are sorted and replaced in ``state_table``.
    """
    tails_df = filter_symbols(store.read_or_empty(state_table, near=batch_df), batch_df)
    features_df = write_fn(
        compute_incremental_features(_filter_in_order_bars(batch_df), tails_df)
    )
    history_df = filter_symbols(tails_df, features_df).unionByName(
        features_df.select(tails_df.columns)
    )
    change.upsert(
        state_table,
        history_tails(history_df),
        replaced=features_df.select("symbol").distinct(),
    )
    return features_df


def _filter_in_order_bars(batch_df: DataFrame) -> DataFrame:
    """Deduplicate bars to their first delivery and drop any that arrived after a later date for the same symbol."""
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bars_df = get_first_bars(batch_df).withColumn(
        "reached", F.max("date").over(running_window)
    )
    return bars_df.filter(col("date") == col("reached")).drop("reached")


def _select_quote_per_symbol(bars_df: DataFrame, precedence: Column) -> DataFrame:
    return (
        bars_df.groupBy("symbol")
        .agg(max_by(struct(_QUOTE_COLUMNS), precedence).alias("quote"))
        .select("quote.*")
    )
