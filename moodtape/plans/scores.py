"""Update the stored sentiment scores. All jobs update them through this module to keep the combined table in sync."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from moodtape.operators.scores import find_changed_dates, build_combined_metrics
from moodtape.schemas import COMBINED_METRICS, PRICE_DATA, SENTIMENT_INDEX
from moodtape.sources.scratch import materialize
from moodtape.sources.store import Change, Store


def overwrite_scores(store: Store, change: Change, scores: DataFrame) -> DataFrame:
    """Overwrite ``sentiment_index`` with ``scores`` and return the dates that changed.

    Only the month partitions containing those dates are read and updated in ``combined_metrics``.
    """
    previous_scores = store.read_or_empty(SENTIMENT_INDEX)
    scores = change.replace(SENTIMENT_INDEX, scores).result()
    changed_dates = find_changed_dates(previous_scores, scores)
    if store.has(PRICE_DATA):
        # At most one row per calendar day, so this is small enough to broadcast.
        changed_dates = broadcast(materialize(changed_dates))
        prices = store.read_or_empty(PRICE_DATA, near=changed_dates).join(
            changed_dates, "date", "left_semi"
        )
        change.upsert(
            COMBINED_METRICS,
            build_combined_metrics(prices, scores),
            replaced=changed_dates,
        )
    return changed_dates


def upsert_scores(store: Store, change: Change, daily: DataFrame) -> DataFrame:
    """Upsert one score per date via ``overwrite_scores``, replacing all stored scores for those dates."""
    retained_scores = store.read_or_empty(SENTIMENT_INDEX).join(
        daily, "date", "left_anti"
    )
    return overwrite_scores(
        store,
        change,
        retained_scores.unionByName(daily.select(retained_scores.columns)),
    )
