"""Labels for the five zones of the fear and greed scale."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

SCORE_RANGE = (0, 100)

# Inclusive lower bound of each zone after the first, followed by the trading desk labels
# and the chart labels, all ordered from fear to greed.
ZONE_LOWER_BOUNDS = (25, 46, 55, 76)
REGIMES = ("Extreme fear", "Risk-off", "Neutral", "Risk-on", "Extreme greed")
BANDS = ("Extreme fear", "Fear", "Neutral", "Greed", "Extreme greed")


def sentiment_regime(score: Column) -> Column:
    """Map a score to its trading regime. Out-of-range scores map to the nearest extreme; null stays null."""
    return _zone_label(score, REGIMES)


def sentiment_band(score: Column) -> Column:
    """Map a score to its chart band, or null if it is out of range."""
    return when(is_valid_score(score), _zone_label(score, BANDS))


def is_valid_score(score: Column) -> Column:
    """Return whether a score is between 0 and 100, inclusive."""
    return score.between(*SCORE_RANGE)


def _zone_label(score: Column, labels: tuple[str, ...]) -> Column:
    zone_index = sum(
        (score >= lower_bound).cast("int") for lower_bound in ZONE_LOWER_BOUNDS
    )
    return get(lit(list(labels)), zone_index)
