"""Resolve the rows in scope for each saved watchlist.

A watchlist's scope is the rows of its symbols, dated at most ``lookback_days`` before the latest
of those rows. Popular symbols appear in a large share of watchlists and cause skew, so joins on
symbol are salted, and per-symbol aggregates are computed in one pass before the join to the
watchlists. Window partitions by watchlist stay small: each holds either its dates, which are
bounded by the calendar, or its symbols, which already fit in a single input row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    nullifzero,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
    zeroifnull,
)

from moodtape.distributed.salting import HotKeys
from moodtape.operators.scope import latest_date
from moodtape.sources.scratch import materialize

WATCHLIST_ID = "watchlist_id"
LISTINGS_PER_SLICE = 100
MAX_CALENDAR_DAYS = 10_000 * 366

_PERIOD_DAYS = 64


def distinct_watchlist_symbols() -> Column:
    """Return a watchlist's symbols without nulls or duplicates, in order of first occurrence."""
    return array_distinct(array_compact("symbols"))


def explode_watchlists(watchlists: DataFrame, *settings: Column | str) -> DataFrame:
    """Explode watchlists into one row per watchlist and distinct ``symbol``."""
    return watchlists.select(
        WATCHLIST_ID, *settings, explode(distinct_watchlist_symbols()).alias("symbol")
    )


def lookback() -> Column:
    """Normalize ``lookback_days``. Null and 0 mean the full history and map to ``MAX_CALENDAR_DAYS``."""
    return greatest(
        least(nullifzero("lookback_days"), lit(MAX_CALENDAR_DAYS)), lit(-1)
    ).alias("lookback")


def compute_per_distinct_watchlist(
    watchlists: DataFrame,
    report_fn: Callable[[DataFrame], DataFrame],
    by_lookback: bool = True,
) -> DataFrame:
    """Apply ``report_fn`` to deduplicated watchlists and join the results back to every watchlist.

    The report must depend only on a watchlist's set of symbols and, if ``by_lookback``, its lookback.
    """
    dedup_key = struct(
        sort_array(distinct_watchlist_symbols()).alias("symbols"),
        *[lookback()] * by_lookback,
    )
    keyed = watchlists.withColumn("contents", dedup_key)
    canonical = min_by(
        struct(WATCHLIST_ID, "symbols", "lookback_days", "momentum_days"), WATCHLIST_ID
    )
    deduped = materialize(keyed.groupBy("contents").agg(canonical.alias("first")))
    id_mapping = materialize(
        keyed.join(deduped, "contents").select(
            WATCHLIST_ID, col("first")[WATCHLIST_ID].alias("twin")
        )
    )
    results = report_fn(deduped.select("first.*")).withColumnRenamed(
        WATCHLIST_ID, "twin"
    )
    return (
        HotKeys(id_mapping, "twin", LISTINGS_PER_SLICE)
        .join(id_mapping, results, [WATCHLIST_ID])
        .drop("twin")
    )


def join_within_lookback(watchlists: DataFrame, series: DataFrame) -> DataFrame:
    """Join each watchlist to the rows of a market-wide series within ``lookback`` days of the series' latest date."""
    series_with_age = series.withColumn("age", datediff(latest_date(series), "date"))
    max_age = least(
        "lookback",
        series.agg(zeroifnull(datediff(F.max("date"), F.min("date")))).scalar(),
    )
    bounded = watchlists.filter(col("lookback") >= 0).withColumn("oldest", max_age)
    return (
        bounded.withColumn("age", explode(sequence(lit(0), "oldest")))
        .join(series_with_age, "age")
        .drop("age", "oldest")
    )


def reverse_cumulative_window(
    *partition_cols: str, tiebreaker: Column | None = None
) -> WindowSpec:
    """Return a window that accumulates the segments of ``WatchlistScopes.summarise`` from each ``start`` onward."""
    return Window.partitionBy("symbol", *partition_cols).orderBy(
        desc("start"), *([] if tiebreaker is None else [tiebreaker])
    )


class WatchlistScopes:
    """The subset of ``rows`` in scope for each watchlist.

    ``members`` has one row per watchlist and symbol in scope, with the watchlist's settings, the
    first date in scope as ``since`` and the symbol's ``last_date``.
    """

    def __init__(self, rows: DataFrame, watchlists: DataFrame):
        watchlist_symbols = explode_watchlists(watchlists, lookback(), "momentum_days")
        self._popular = HotKeys(watchlist_symbols, "symbol", LISTINGS_PER_SLICE)

        date_ranges = rows.groupBy("symbol").agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date")
        )
        cutoff = date_sub(
            F.max("last_date").over(Window.partitionBy(WATCHLIST_ID)), col("lookback")
        )
        self.members = (
            self._popular.join(watchlist_symbols, date_ranges, [WATCHLIST_ID])
            .withColumn("since", greatest("first_date", cutoff))
            .filter(col("since") <= col("last_date"))
            .drop("first_date")
        )

    def expand(self, rows: DataFrame) -> DataFrame:
        """Return each row once for every watchlist that has it in scope."""
        # Include the period in the join key so a watchlist is not joined to years of history before its lookback.
        member_periods = self.members.withColumn(
            "period",
            explode(sequence(_period_index("since"), _period_index("last_date"))),
        )
        rows_with_period = rows.withColumn("period", _period_index("date"))
        joined = self._popular.join(
            member_periods,
            rows_with_period,
            [WATCHLIST_ID],
            also_on=["period"],
            fans_out=True,
        )
        return joined.filter(col("date") >= col("since")).drop("period")

    def summarise(
        self,
        rows: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        *min_dates: Column,
    ) -> DataFrame:
        """Aggregate each member's rows from ``start`` onward: the later of ``since`` and a date in ``min_dates``.

        Each symbol's history is split into segments at its start dates, so a row is aggregated only
        once regardless of their number. ``aggregate_fn`` receives the rows tagged with their segment's
        ``start``, plus one otherwise-null marker row per segment. It must accumulate the segments over
        ``reverse_cumulative_window``. With several ``min_dates``, each member is returned once per
        date, indexed from 0 by ``start_no``.
        """
        start_dates = array(
            *(greatest("since", min_date) for min_date in min_dates or ["since"])
        )
        exploded_starts = posexplode("starts").alias("start_no", "start")
        members = self.members.withColumn("starts", start_dates).select(
            *self.members.columns, exploded_starts
        )
        rows_with_markers = rows.unionByName(
            members.select("symbol", "start").distinct(), allowMissingColumns=True
        )
        markers_first_window = Window.partitionBy("symbol").orderBy(
            coalesce("start", "date"), isnull("start")
        )
        segment_start = F.max("start").over(
            markers_first_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        segments = rows_with_markers.withColumn("start", segment_start).dropna(
            subset=["start"]
        )
        return self._popular.join(
            members, aggregate_fn(segments), [WATCHLIST_ID], also_on=["start"]
        )


def _period_index(date_col: str) -> Column:
    return floor(unix_date(date_col) / _PERIOD_DAYS)
