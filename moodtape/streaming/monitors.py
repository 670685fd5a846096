"""Streaming jobs that monitor the price feed and the audit log."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag
from pyspark.sql.streaming import StreamingQuery

from moodtape.functions.times import to_epoch_seconds, interval
from moodtape.operators.validation import screen_bars
from moodtape.plans.alerts import alert_on_checks
from moodtape.schemas import Table
from moodtape.sources.store import Change, Store
from moodtape.streaming.runner import run_batches, upsert_daily_aggregate

CLOSED_FEED_GAPS = Table(
    "ended_silences",
    "symbol string, silent_from timestamp_ntz, resumed_at timestamp_ntz",
)
LAST_LANDINGS = Table("last_landings", "symbol string, landed_at timestamp_ntz")
LANDING_QUALITY = Table(
    "landing_quality",
    "date date, row_count bigint, faulty_rows bigint, missing_values bigint, negative_values bigint",
    key=("date",),
)

FEED_GAP_THRESHOLD = timedelta(hours=72)


def stream_feed_silences(
    store: Store,
    landed: DataFrame,
    silence: timedelta = FEED_GAP_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Record each gap of at least ``silence`` in a symbol's feed once the feed resumes.

    Rows must arrive in ``landed_at`` order. Arrivals are grouped into time buckets of length
    ``silence``. A gap cannot fit inside one bucket, so only each symbol's first and last arrival
    per bucket are shuffled. The state holds the latest arrival time for each symbol.
    """
    time_bucket = floor(
        to_epoch_seconds(col("landed_at")) / silence.total_seconds()
    ).alias("slot")

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        arrivals_df = store.read_or_empty(LAST_LANDINGS).union(batch_df)
        buckets_df = arrivals_df.groupBy("symbol", time_bucket).agg(
            F.min("landed_at").alias("resumed_at"),
            F.max("landed_at").alias("last_landing"),
        )
        gaps_df = buckets_df.withColumn(
            "silent_from",
            lag("last_landing").over(Window.partitionBy("symbol").orderBy("slot")),
        )
        change.append(
            CLOSED_FEED_GAPS,
            gaps_df.filter(col("resumed_at") >= col("silent_from") + interval(silence)),
        )
        change.replace(
            LAST_LANDINGS,
            arrivals_df.groupBy("symbol").agg(F.max("landed_at").alias("landed_at")),
        )

    return run_batches(
        store,
        "stream_feed_silences",
        landed.select("symbol", "landed_at"),
        process_batch,
        every,
    )


def find_feed_gaps(store: Store, silence: timedelta = FEED_GAP_THRESHOLD) -> DataFrame:
    """Return closed feed gaps and gaps still open as of the latest arrival. Open gaps have a null ``resumed_at``."""
    latest_df = store.read_or_empty(LAST_LANDINGS)
    open_gaps_df = latest_df.filter(
        col("landed_at") + interval(silence)
        <= latest_df.agg(F.max("landed_at")).scalar()
    )
    closed_gaps_df = store.read_or_empty(CLOSED_FEED_GAPS)
    return closed_gaps_df.unionByName(
        open_gaps_df.withColumnRenamed("landed_at", "silent_from"),
        allowMissingColumns=True,
    )


def stream_audit_alerts(
    store: Store, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply ``alert_on_checks`` to a file-based audit log stream. All rows of an audit run must arrive together."""
    return run_batches(
        store, "stream_audit_alerts", log, partial(alert_on_checks, store), every
    )


def stream_landing_quality(
    store: Store, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain total and invalid row counts per UTC landing date in ``landing_quality``, ahead of the nightly audit.

    There is no watermark because files are counted however late they arrive. State is bounded at one row per date.
    """
    reasons = col("reasons")
    daily_counts_df = (
        screen_bars(landed)
        .groupBy(col("landed_at").cast("date").alias("date"))
        .agg(
            count("*").alias("row_count"),
            count_if(reasons != "").alias("faulty_rows"),
            count_if(reasons.contains("no_")).alias("missing_values"),
            count_if(reasons.contains("negative_")).alias("negative_values"),
        )
    )
    return upsert_daily_aggregate(
        store, "stream_landing_quality", daily_counts_df, LANDING_QUALITY, every
    )
