"""Streaming daily liquidity aggregation over bars that arrive in ``landed_at`` order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from moodtape.functions.numeric import total
from moodtape.functions.times import interval
from moodtape.operators.bars import get_first_bars
from moodtape.schemas import BAR_KEY, LANDED_BARS_SCHEMA, Table
from moodtape.sources.store import Change, Store
from moodtape.streaming.runner import run_batches

DAILY_LIQUIDITY = Table(
    "daily_liquidity", "date date, symbol_count bigint, total_volume bigint"
)
LATE_BARS = Table("late_bars", LANDED_BARS_SCHEMA)
COUNTED_BARS = Table("counted_bars", "symbol string, date date")

DAILY_WATERMARK_DELAY = timedelta(hours=72)


def stream_daily_liquidity(
    store: Store,
    landed: DataFrame,
    stays_open: timedelta = DAILY_WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate each bar's first on-time delivery into ``daily_liquidity``.

    Late rows and rows with a null date are appended to ``late_bars``. Lateness depends on the row's
    own ``landed_at``, so it is independent of batch boundaries. The deduplication state holds the
    keys of bars already counted, which are evicted once their day's window closes.
    """
    closes_at = col("date").cast("date").cast("timestamp_ntz") + interval(stays_open)

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        is_on_time = coalesce(col("landed_at") < closes_at, lit(False))
        change.append(LATE_BARS, batch_df.filter(~is_on_time))

        counted_df = store.read_or_empty(COUNTED_BARS)
        new_bars_df = get_first_bars(
            batch_df.filter(is_on_time), ["landed_at", "seq"]
        ).join(counted_df, BAR_KEY, "left_anti")
        is_open = closes_at > batch_df.agg(F.max("landed_at")).scalar()
        change.replace(
            COUNTED_BARS,
            counted_df.union(new_bars_df.select(BAR_KEY)).filter(
                coalesce(is_open, lit(True))
            ),
        )

        increments_df = new_bars_df.select("date", lit(1), "volume")
        by_date = (
            store.read_or_empty(DAILY_LIQUIDITY).union(increments_df).groupBy("date")
        )
        change.replace(
            DAILY_LIQUIDITY,
            by_date.agg(*(total(c).alias(c) for c in ("symbol_count", "total_volume"))),
        )

    return run_batches(store, "stream_daily_liquidity", landed, process_batch, every)
