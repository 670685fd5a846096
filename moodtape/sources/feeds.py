"""Read the raw input feeds with explicit schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodtape import schemas


@dataclass(frozen=True)
class Feeds:
    """Reader for a landing folder that stores each feed as ``<name>.parquet``, either a file or a folder."""

    spark: SparkSession
    folder: str

    @cached_property
    def price_bars(self) -> DataFrame:
        """Daily bars, one row per record received. ``seq`` is the arrival order."""
        return self._read("price_bars")

    @cached_property
    def price_updates(self) -> DataFrame:
        """Bars received since the last full refresh: new dates, late-arriving data and corrections."""
        return self._read("price_updates")

    @cached_property
    def price_downloads(self) -> DataFrame:
        """Raw price API responses, one row per attempt."""
        return self._read("price_downloads")

    @cached_property
    def sentiment_feed(self) -> DataFrame:
        """The current sentiment history, as unparsed strings."""
        return self._read("sentiment_feed")

    @cached_property
    def sentiment_payloads(self) -> DataFrame:
        """Raw sentiment API responses, one row per request."""
        return self._read("sentiment_payloads")

    @cached_property
    def tracked_symbols(self) -> DataFrame:
        """The manually maintained list of tickers to load."""
        return self._read("tracked_symbols")

    @cached_property
    def watchlists(self) -> DataFrame:
        """Saved dashboard settings: symbols, lookback and momentum window."""
        return self._read("watchlists")

    @cached_property
    def audit_log(self) -> DataFrame:
        """Log entries from previous audit runs."""
        return self._read("audit_log")

    def path(self, name: str) -> str:
        """Return the path of a feed."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.FEED_SCHEMAS[name]).parquet(
            self.path(name)
        )
