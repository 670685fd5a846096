"""Build dashboard panels from a store for an ad hoc selection of symbols, lookback and momentum window."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.operators import (
    assets,
    briefing,
    correlation,
    market,
    sentiment,
    watchlists,
)
from moodtape.operators.scope import (
    DEFAULT_LOOKBACK_DAYS,
    filter_lookback,
    filter_symbols,
)
from moodtape.operators.validation import EmptyInputError
from moodtape.schemas import (
    COMBINED_METRICS,
    SENTIMENT_INDEX,
    SYMBOL_MARKS,
    WATCHLISTS_SCHEMA,
    Table,
)
from moodtape.sources.scratch import create_small_dataframe
from moodtape.sources.store import Store


@dataclass(frozen=True)
class PanelSelection:
    """A user's panel filters. ``symbols=None`` selects the whole market; a lookback of None or 0, the full history."""

    store: Store
    symbols: Sequence[str] | None = None
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS
    momentum_days: int = market.DEFAULT_MOMENTUM_DAYS
    released: bool = False

    @cached_property
    def combined(self) -> DataFrame:
        """The rows in scope. Symbol watermarks give the latest date, so months before the lookback are pruned."""
        since = None
        if self.lookback_days and (
            last_date := self._chosen(SYMBOL_MARKS).agg(F.max("mark")).first()[0]
        ):
            since = date.fromordinal(max(last_date.toordinal() - self.lookback_days, 1))
        return self._chosen(COMBINED_METRICS, since)

    @cached_property
    def scores(self) -> DataFrame:
        """The sentiment scores within the lookback, measured from the latest score date."""
        return filter_lookback(
            self.store.read(SENTIMENT_INDEX, self.released), self.lookback_days
        )

    @cached_property
    def watchlist(self) -> DataFrame:
        """The selection as a single-row watchlist DataFrame."""
        if self.symbols is None:
            raise EmptyInputError("this panel needs a choice of symbols")
        row = 0, None, list(self.symbols), self.lookback_days, self.momentum_days
        return create_small_dataframe(self.store.spark, WATCHLISTS_SCHEMA, [row])

    def _chosen(self, table: Table, since: date | None = None) -> DataFrame:
        if self.symbols is None:
            return self.store.read(table, self.released, since=since)
        symbols_df = create_small_dataframe(
            self.store.spark, "symbol string", zip(self.symbols)
        )
        return filter_symbols(
            self.store.read(table, self.released, symbols_df, since), self.symbols
        )


PANELS: dict[str, Callable[[PanelSelection], DataFrame]] = {
    "asset_scorecard": lambda selection: assets.asset_scorecard(
        selection.combined, selection.momentum_days
    ),
    "risk_return": lambda selection: assets.risk_return(
        PANELS["asset_scorecard"](selection)
    ),
    "position_snapshot": lambda selection: assets.position_snapshot(selection.combined),
    "format_snapshot": lambda selection: assets.format_snapshot(
        PANELS["position_snapshot"](selection)
    ),
    "correlation_matrix": lambda selection: correlation.correlation_matrix(
        selection.combined
    ),
    "daily_health": lambda selection: market.daily_health(selection.combined),
    "daily_volatility": lambda selection: market.daily_volatility(selection.combined),
    "daily_volume": lambda selection: market.daily_volume(selection.combined),
    "driver_series": lambda selection: market.driver_series(selection.combined),
    "kpi_health": lambda selection: market.kpi_health(
        selection.combined, selection.momentum_days
    ),
    "kpi_volatility": lambda selection: market.kpi_volatility(selection.combined),
    "kpi_volume": lambda selection: market.kpi_volume(selection.combined),
    "kpi_sentiment": lambda selection: sentiment.kpi_sentiment(selection.scores),
    "sentiment_summary": lambda selection: sentiment.sentiment_summary(
        selection.scores
    ),
    "sentiment_overlay": lambda selection: sentiment.sentiment_overlay(
        selection.combined, selection.scores
    ),
    "briefing_captions": lambda selection: briefing.briefing_captions(
        selection.combined, selection.scores, selection.watchlist
    ),
    "executive_briefing": lambda selection: briefing.executive_briefing(
        selection.combined, selection.scores, selection.watchlist
    ),
    "sentiment_flow": lambda selection: briefing.sentiment_flow(
        selection.combined, selection.scores, selection.watchlist
    ),
    "market_drivers": lambda selection: watchlists.market_drivers(
        selection.combined, selection.watchlist
    ),
    "scope_counts": lambda selection: watchlists.scope_counts(
        selection.combined, selection.watchlist
    ),
    "top_movers": lambda selection: watchlists.top_movers(
        selection.combined, selection.watchlist
    ),
    "watchlist_scorecard": lambda selection: watchlists.watchlist_scorecard(
        selection.combined, selection.watchlist
    ),
    "watchlist_trajectory": lambda selection: watchlists.watchlist_trajectory(
        selection.combined, selection.watchlist
    ),
    "watchlist_trends": lambda selection: watchlists.watchlist_trends(
        selection.combined, selection.scores, selection.watchlist
    ),
}
