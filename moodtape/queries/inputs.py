"""Shared query inputs: the feeds and the tables derived from them."""

from dataclasses import replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from moodtape.operators.bars import get_first_bars, filter_tracked_bars
from moodtape.operators.features import add_features
from moodtape.operators.scope import filter_lookback, latest_date
from moodtape.operators.scores import build_combined_metrics, normalize_sentiment
from moodtape.plans.refresh import (
    derive_prices,
    build_prices_from_landed,
    overwrite_market_tables,
)
from moodtape.schemas import COMBINED_METRICS, SENTIMENT_INDEX
from moodtape.sources.feeds import Feeds
from moodtape.sources.scratch import create_scratch_folder
from moodtape.sources.store import Store

# Defaults for time-dependent queries: the audit timestamps before and after the updates,
# and the first date held out from training.
AUDIT_TIME = datetime(2026, 1, 2, 6)
UPDATE_TIME = datetime(2026, 1, 16, 6)
HOLDOUT_START = date(2025, 7, 1)


class QueryInputs(Feeds):
    """The feeds in a folder, plus lazy DataFrames for the tables a refresh derives from them."""

    @cached_property
    def bars(self) -> DataFrame:
        """Bars deduplicated to the first arrival per symbol and date, including untracked symbols."""
        return get_first_bars(self.price_bars)

    @cached_property
    def featured_bars(self) -> DataFrame:
        """``bars`` with returns, volatility and volume change."""
        return add_features(self.bars)

    @cached_property
    def tracked_bars(self) -> DataFrame:
        """The subset of ``bars`` that a refresh loads."""
        return filter_tracked_bars(self.bars, self.tracked_symbols)

    @cached_property
    def prices(self) -> DataFrame:
        """The rows of ``price_data``."""
        return derive_prices(self.bars, self.tracked_symbols)

    @cached_property
    def scores(self) -> DataFrame:
        """The rows of ``sentiment_index``."""
        return normalize_sentiment(self.sentiment_feed)

    @cached_property
    def combined(self) -> DataFrame:
        """The rows of ``combined_metrics``."""
        return build_combined_metrics(self.prices, self.scores)

    @cached_property
    def recent(self) -> DataFrame:
        """``combined`` filtered to the default lookback. Derived columns are computed over the full history."""
        return filter_lookback(self.combined, anchor=latest_date(self.tracked_bars))

    @cached_property
    def recent_scores(self) -> DataFrame:
        """``scores`` filtered to the default lookback, measured from the latest score date."""
        return filter_lookback(self.scores)

    def empty_store(self) -> Store:
        """Create an empty store in the shared scratch folder."""
        return Store(self.spark, create_scratch_folder(self.spark, "store").path)

    def refreshed_store(self) -> Store:
        """Create a store populated with the three market tables."""
        store = self.empty_store()
        with store.change() as change:
            overwrite_market_tables(
                change,
                build_prices_from_landed(self.price_bars, self.tracked_symbols),
                self.scores,
            )
        return store

    def dashboard_store(self) -> Store:
        """Create a store with the two tables the dashboard reads. They are never updated, so they are unpartitioned."""
        store = self.empty_store()
        with store.change() as change:
            change.replace(SENTIMENT_INDEX, self.scores)
            change.replace(
                replace(COMBINED_METRICS, by_month=False, by_symbol=False),
                self.combined,
            )
        return store
