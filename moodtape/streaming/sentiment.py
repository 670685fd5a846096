"""Streaming jobs over raw sentiment API payloads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, max_by, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from moodtape.functions.times import interval
from moodtape.operators.bars import normalize_dated_bars, get_first_bars
from moodtape.plans.intake import INVALID_PAYLOADS
from moodtape.plans.scores import upsert_scores
from moodtape.schemas import BAR_KEY, Table
from moodtape.sources.scratch import materialize
from moodtape.sources.sentiment_answers import get_daily_scores, get_invalid_payloads
from moodtape.sources.store import Change, Store
from moodtape.streaming.runner import run_batches, upsert_daily_aggregate

SCORE_READINGS = Table(
    "score_readings",
    "date date, first_score int, fear_greed int, payload_count bigint",
    key=("date",),
)
STREAMED_INVALID_PAYLOADS = Table("streamed_invalid_payloads", INVALID_PAYLOADS.schema)
DAY_REPORTS = Table(
    "day_reports",
    "date date, fetched_at timestamp_ntz, payload_id bigint, fear_greed int",
)
WAITING_BARS = Table(
    "waiting_bars", "symbol string, date date, seq bigint, landed_at timestamp_ntz"
)
SETTLED_BARS = Table(
    "settled_bars",
    "symbol string, date date, seq bigint, payload_id bigint, fear_greed int",
    by_month=True,
    by_symbol=True,
)

MAX_WAIT = timedelta(hours=48)


def stream_sentiment_index(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each date's first and latest score in ``score_readings``, regardless of payload arrival order.

    The latest score is also upserted into ``sentiment_index``. There is no watermark because any date
    may still be revised. State is bounded at one row per date.
    """
    daily_scores_df = (
        get_daily_scores(payloads)
        .groupBy("date")
        .agg(
            min_by("fear_greed", "payload_id").alias("first_score"),
            max_by("fear_greed", "payload_id").alias("fear_greed"),
            count("*").alias("payload_count"),
        )
    )
    return upsert_daily_aggregate(
        store,
        "stream_sentiment_index",
        daily_scores_df,
        SCORE_READINGS,
        every,
        also=upsert_scores,
    )


def stream_payload_quarantine(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the payloads that ``stream_sentiment_index`` rejects to a quarantine table, with rejection reasons."""

    def process_batch(invalid_df: DataFrame, change: Change) -> None:
        change.append(STREAMED_INVALID_PAYLOADS, invalid_df)

    return run_batches(
        store,
        "stream_payload_quarantine",
        get_invalid_payloads(payloads),
        process_batch,
        every,
    )


def stream_bar_sentiment(
    store: Store,
    landed: DataFrame,
    payloads: DataFrame,
    max_wait: timedelta = MAX_WAIT,
    every: str | None = None,
) -> StreamingQuery:
    """Left join each bar to the first sentiment report for its date, if they arrive within ``max_wait`` of each other.

    Each stream must be in time order, but either may run ahead of the other. A bar is buffered until its
    date has a report or the payload stream passes its deadline, and is then appended to ``settled_bars``.
    """
    tolerance = interval(max_wait)
    bars_df = normalize_dated_bars(landed).select(*BAR_KEY, "seq", "landed_at")
    scores_df = get_daily_scores(payloads)

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        stored_reports_df = store.read_or_empty(DAY_REPORTS)
        all_reports_df = stored_reports_df.union(
            batch_df.filter(col("payload_id").isNotNull()).select(
                stored_reports_df.columns
            )
        )
        first_reports_df = (
            all_reports_df.groupBy("date")
            .agg(F.min(struct(stored_reports_df.columns)).alias("first"))
            .select("first.*")
        )
        reports_df = change.replace(DAY_REPORTS, first_reports_df).result()

        new_bars_df = batch_df.filter(col("seq").isNotNull()).select(bars_df.columns)
        pending_df = materialize(
            get_first_bars(
                store.read_or_empty(WAITING_BARS).union(new_bars_df),
                ["landed_at", "seq"],
            )
        )
        # Settled bars are pruned to the batch's months, and are not shuffled when the batch is small.
        settled_df = store.read_or_empty(SETTLED_BARS, near=pending_df).join(
            pending_df, BAR_KEY, "left_semi"
        )
        # Reports have one row per date, so they are small enough to broadcast.
        joined_df = pending_df.join(settled_df, BAR_KEY, "left_anti").join(
            broadcast(reports_df), "date", "left"
        )

        landed_at = col("landed_at")
        fetched_at = col("fetched_at")
        is_expired = landed_at + tolerance < reports_df.agg(F.max(fetched_at)).scalar()
        flagged_df = materialize(
            joined_df.withColumn(
                "is_settled", fetched_at.isNotNull() | is_expired.eqNullSafe(True)
            )
        )
        within_tolerance = fetched_at.between(
            landed_at - tolerance, landed_at + tolerance
        )
        report_cols = {
            name: when(within_tolerance, col(name))
            for name in ("payload_id", "fear_greed")
        }
        change.append(
            SETTLED_BARS, flagged_df.filter("is_settled").withColumns(report_cols)
        )
        change.replace(WAITING_BARS, flagged_df.filter("NOT is_settled"))

    combined_df = bars_df.unionByName(scores_df, allowMissingColumns=True)
    return run_batches(store, "stream_bar_sentiment", combined_df, process_batch, every)


def bar_sentiment(store: Store) -> DataFrame:
    """Return all bars seen so far with their sentiment report columns, which are null for pending or unmatched bars."""
    pending_df = store.read_or_empty(WAITING_BARS).drop("landed_at")
    return store.read_or_empty(SETTLED_BARS).unionByName(
        pending_df, allowMissingColumns=True
    )
