"""Models that train on dates before a cutoff and predict dates on or after it.

To avoid look-ahead bias, features never use future data, and a bar is used for training only if
its outcome was also known before the cutoff.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    exp,
    explode,
    greatest,
    lead,
    lit,
    ln,
    sequence,
    signum,
    when,
    zeroifnull,
)

from moodtape.functions.numeric import clamp
from moodtape.operators.bars import DateLike
from moodtape.operators.features import VOLATILITY_WINDOW_BARS, symbol_date_window
from moodtape.operators.scores import join_daily_score
from moodtape.sources.scratch import materialize

# Default for ``max_move``: caps each absolute return so that one bad price cannot dominate a feature.
MAX_MOVE = 0.25
# Offset added before taking logarithms, to avoid log(0).
MIN_MOVE = 1e-4
SENTIMENT_HALF_LIVES = (2, 7, 21)
SENTIMENT_LOOKBACK_DAYS = 90
# Scaled scores are clamped this far from 0 and 1, where the log-odds are infinite.
SCALE_MARGIN = 0.03

_VOLATILITY_FEATURES = ["last_week", "last_month", "usual"]
_RIDGE_PENALTY = 1e-4


def volatility_forecast(
    prices: DataFrame,
    cutoff: DateLike,
    horizon: int = VOLATILITY_WINDOW_BARS,
    max_move: float = MAX_MOVE,
) -> DataFrame:
    """Predict volatility ``horizon`` bars ahead, alongside the ``actual`` value where it is known.

    The regression is fitted in log space, so it estimates the typical outcome rather than the mean.
    ``max_move`` caps each return used in the features; outcomes and forecasts are not capped.
    """
    bars = _with_outcome(prices, "volatility", horizon, max_move)
    label = ln(col("outcome") + MIN_MOVE)
    log_prediction = _fit_glm(
        _filter_training_rows(bars, cutoff),
        _VOLATILITY_FEATURES,
        label,
        "gaussian",
        untrained=col("last_month"),
    )
    predicted = greatest(exp(log_prediction) - MIN_MOVE, lit(0.0)).alias("predicted")
    return bars.filter(col("date") >= cutoff).select(
        "symbol", "date", "volatility", col("outcome").alias("actual"), predicted
    )


def large_move_classifier(
    prices: DataFrame,
    cutoff: DateLike,
    threshold: float = 0.05,
    max_move: float = MAX_MOVE,
) -> DataFrame:
    """Predict the probability that a symbol's next absolute return exceeds ``threshold``.

    Uses logistic regression on the same features as ``volatility_forecast``.
    """
    bars = _with_outcome(prices, "returns", 1, max_move).withColumn(
        "large_move", F.abs("outcome") > threshold
    )
    probability = _fit_glm(
        _filter_training_rows(bars, cutoff),
        _VOLATILITY_FEATURES,
        col("large_move"),
        "binomial",
        untrained=lit(0.5),
    )
    return bars.filter(col("date") >= cutoff).select(
        "symbol", "date", "large_move", probability.alias("probability")
    )


def sentiment_nowcast(
    prices: DataFrame,
    scores: DataFrame,
    cutoff: DateLike,
    lookback_days: int = SENTIMENT_LOOKBACK_DAYS,
) -> DataFrame:
    """Estimate each trading day's score from market breadth, exponentially decayed at three half-lives.

    Breadth is the fraction of rising symbols minus that of falling ones, so it is robust to bad prices.
    The regression is on the score's log-odds, so every estimate is in the valid range. Training days
    are weighted by their squared symbol count, and the features cover the last ``lookback_days`` days.
    """
    daily_breadth = prices.groupBy("date").agg(
        zeroifnull(avg(signum("returns"))).alias("breadth"), count("*").alias("symbols")
    )
    age = col("age")
    decayed_breadth = {
        f"half_life_{half_life}": col("breadth") * F.pow(0.5, age / half_life)
        for half_life in SENTIMENT_HALF_LIVES
    }
    daily_features = (
        daily_breadth.withColumn(
            "age", explode(sequence(lit(0), lit(lookback_days - 1)))
        )
        .groupBy(date_add("date", age).alias("date"))
        .agg(
            F.max(when(age == 0, col("symbols"))).alias("symbols"),
            *(F.sum(expr).alias(name) for name, expr in decayed_breadth.items()),
        )
        .filter(col("symbols").isNotNull())
    )
    daily_features = materialize(join_daily_score(daily_features, scores))

    training = daily_features.filter(
        (col("date") < cutoff) & col("fear_greed").isNotNull()
    )
    scaled_score = clamp(col("fear_greed") / 100, SCALE_MARGIN, 1 - SCALE_MARGIN)
    weight = col("symbols") ** 2
    log_odds = _fit_glm(
        training,
        list(decayed_breadth),
        ln(scaled_score / (1 - scaled_score)),
        "gaussian",
        lit(0.0),
        weight,
    )
    estimate = (100 * _logistic(log_odds)).alias("estimate")
    return daily_features.filter(col("date") >= cutoff).select(
        "date", "fear_greed", estimate
    )


def _with_outcome(
    prices: DataFrame, column: str, horizon: int, max_move: float
) -> DataFrame:
    """Return bars with non-null volatility, their features, and ``column`` ``horizon`` bars ahead as ``outcome``."""
    window = symbol_date_window()
    abs_return = clamp(F.abs("returns"), 0.0, max_move) + MIN_MOVE
    bars = prices.select(
        "symbol",
        "date",
        "volatility",
        ln(avg(abs_return).over(window.rowsBetween(-6, 0))).alias("last_week"),
        ln(avg(abs_return).over(window.rowsBetween(-29, 0))).alias("last_month"),
        avg(ln(abs_return))
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("usual"),
        lead(column, horizon).over(window).alias("outcome"),
        lead("date", horizon).over(window).alias("outcome_date"),
    )
    return materialize(bars.filter(col("volatility").isNotNull()))


def _filter_training_rows(bars: DataFrame, cutoff: DateLike) -> DataFrame:
    return bars.filter((col("outcome_date") < cutoff) & col("outcome").isNotNull())


def _fit_glm(
    training: DataFrame,
    features: Sequence[str],
    label: Column,
    family: str,
    untrained: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a linear (``gaussian``) or logistic (``binomial``) model and return its prediction as a column expression.

    If the label is constant, return that constant. If there are no training rows, fall back to ``untrained``.
    """
    examples = training.select(
        *features, label.cast("double").alias("label"), lit(weight).alias("weight")
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return untrained if min_label is None else lit(min_label)
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, weightCol="weight", tol=1e-3
    ).fit(assembled)
    linear_predictor = (
        sum(col(name) * float(coef) for name, coef in zip(features, model.coefficients))
        + model.intercept
    )
    return _logistic(linear_predictor) if family == "binomial" else linear_predictor


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
