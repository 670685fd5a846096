"""Parse sentiment scores, join them to bars, and upsert revisions into the score history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    when,
)

from moodtape.functions.numeric import market_health
from moodtape.functions.parsing import epoch_day, score_value
from moodtape.schemas import BAR_KEY, OHLCV_COLUMNS, FEATURE_COLUMNS

SLICES_PER_DAY = 16


def normalize_sentiment(feed: DataFrame) -> DataFrame:
    """Parse valid records into a date and integer score. Duplicates and out-of-range scores are kept for the audit."""
    scores = feed.select(
        epoch_day(col("timestamp")).alias("date"),
        score_value(col("value")).alias("fear_greed"),
    )
    return scores.dropna()


def get_rejected_scores(feed: DataFrame) -> DataFrame:
    """Return the records dropped by ``normalize_sentiment``, each with a rejection ``reason``."""
    reason = when(epoch_day(col("timestamp")).isNull(), "bad_timestamp").when(
        score_value(col("value")).isNull(), "bad_value"
    )
    return feed.withColumn("reason", reason).filter(col("reason").isNotNull())


def get_daily_max_scores(scores: DataFrame) -> DataFrame:
    """Return the maximum score per day. The result has one row per day, so it is safe to broadcast."""
    return scores.groupBy("date").agg(F.max("fear_greed").alias("fear_greed"))


def join_daily_score(
    bars: DataFrame, scores: DataFrame, how: str = "left"
) -> DataFrame:
    """Broadcast-join the daily maximum score to each bar, without duplicating or shuffling bars."""
    return bars.join(broadcast(get_daily_max_scores(scores)), "date", how)


def join_sentiment(
    prices: DataFrame, scores: DataFrame, output_col: str = "fear_greed"
) -> DataFrame:
    """Left-join bars to every score for their date. Missing scores stay null and are not forward-filled.

    Duplicates make the size of ``scores`` unbounded, so Spark decides by size whether to broadcast it.
    To limit skew in a shuffle join, the join key is salted by symbol into ``SLICES_PER_DAY`` buckets per day.
    """
    salted_prices = prices.withColumn(
        "day_slice", pmod(F.hash("symbol"), lit(SLICES_PER_DAY))
    )
    all_salts = explode(sequence(lit(0), lit(SLICES_PER_DAY - 1))).alias("day_slice")
    replicated_scores = scores.select(
        "date", col("fear_greed").alias(output_col), all_salts
    )
    return salted_prices.join(replicated_scores, ["date", "day_slice"], "left").select(
        *prices.columns, output_col
    )


def add_market_health(df: DataFrame) -> DataFrame:
    """Add ``market_health``, computed from ``volume``, ``volatility`` and ``fear_greed``."""
    return df.withColumn(
        "market_health", market_health("volume", "volatility", "fear_greed")
    )


def build_combined_metrics(prices: DataFrame, scores: DataFrame) -> DataFrame:
    """Build the ``combined_metrics`` table by joining prices to scores and adding market health."""
    return add_market_health(join_sentiment(prices, scores))


def upsert_readings(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert each day's latest reading into a history of one score per day, recording the ``action`` taken."""
    latest_readings = readings.groupBy("date").agg(
        max_by("fear_greed", "payload_id").alias("reading"),
        F.max("payload_id").alias("payload_id"),
    )
    stored_score = col("stored_score")
    action = (
        when(stored_score.isNull(), "inserted")
        .when(col("reading") != stored_score, "updated")
        .otherwise("kept")
    )
    merged = stored.withColumnRenamed("fear_greed", "stored_score").join(
        latest_readings, "date", "full"
    )
    score = coalesce("reading", stored_score).alias("fear_greed")
    return merged.select(
        "date", score, stored_score, "payload_id", action.alias("action")
    )


def find_changed_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the dates whose scores differ between two histories, including differences in duplicate counts."""
    signed_scores = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    count_diffs = signed_scores.groupBy("date", "fear_greed").agg(
        F.sum("sign").alias("surplus")
    )
    return count_diffs.filter(col("surplus") != 0).select("date").distinct()


def restate_combined_rows(combined: DataFrame, revised_scores: DataFrame) -> DataFrame:
    """Return one rescored row for each bar that is not already stored as a single row with its day's revised score.

    Each row includes the bar's maximum ``old_score`` and the number of ``rows_replaced``.
    """
    joined = join_daily_score(
        combined.withColumnRenamed("fear_greed", "old_score"), revised_scores, "inner"
    )
    # A bar's stored rows differ only in score and health, so grouping by the other columns deduplicates them.
    bars = joined.groupBy(*BAR_KEY, *OHLCV_COLUMNS, *FEATURE_COLUMNS, "fear_greed").agg(
        count("*").alias("rows_replaced"), F.max("old_score").alias("old_score")
    )
    is_up_to_date = (col("rows_replaced") == 1) & equal_null("old_score", "fear_greed")
    return add_market_health(bars.filter(~is_up_to_date))
