"""Anomaly detection for OHLCV bars, scored against a per-symbol baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    isnull,
    least,
    lit,
    ln,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from moodtape.schemas import BAR_KEY, OHLCV_COLUMNS

ANOMALY_THRESHOLD = 8.0
NUM_NEIGHBOURS = 5

# (prior scale, minimum scale) per signal. The prior covers symbols with no history and is outweighed
# after a few bars; the minimum prevents false positives on flat series.
_SCALES = {
    "price_spike": (0.02, 0.002),
    "outside_range": (0.02, 0.002),
    "volume_spike": (0.3, 0.1),
}
_PRIOR_BARS = 5


def bar_anomaly_scores(
    bars: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each bar's ``anomaly_score``, its strongest ``signal``, and whether it exceeds ``threshold``.

    Three signals are computed on log values: a close that deviates from the medians of both the
    preceding and following non-null closes, an open or close outside the bar's high-low range, and a
    volume spike measured the same way as for the close. This flags two consecutive bad prints without
    flagging their valid neighbours or a persistent level shift. Each signal is normalised by a per-symbol
    median scale, which is robust to outliers, and the score is the largest ratio. Null and
    non-positive values produce no signal; the rule-based checks report those.
    """
    log_bars = bars.select(
        *BAR_KEY, *(ln(name).alias(name) for name in OHLCV_COLUMNS)
    ).repartition("symbol")
    deviations = _with_neighbour_deviations(
        _with_neighbour_deviations(log_bars, "close"), "volume"
    )
    body_high = greatest("open", "close")
    body_low = least("open", "close")
    signals = {
        "price_spike": (_spike_magnitude("close"), F.abs("close_in")),
        "outside_range": (
            greatest(body_high - col("high"), col("low") - body_low),
            F.abs(col("high") - col("low")),
        ),
        "volume_spike": (_spike_magnitude("volume"), F.abs("volume_in")),
    }
    scores = []
    for name, (magnitude, baseline) in signals.items():
        ratio = greatest(magnitude / _shrunk_median(baseline, *_SCALES[name]), lit(0.0))
        scores.append(struct(ratio.alias("score"), lit(name).alias("signal")))
    score = col("strongest.score")
    return deviations.withColumn("strongest", greatest(*scores)).select(
        "symbol",
        "date",
        score.alias("anomaly_score"),
        when(score > 0, col("strongest.signal")).alias("signal"),
        (score > threshold).alias("is_anomaly"),
    )


def _with_neighbour_deviations(log_bars: DataFrame, col_name: str) -> DataFrame:
    """Add each value's deviation from the median of the preceding (``_in``) and following (``_out``) non-null values.

    Near either end of a series, one frame is too short to be robust to two outliers, so both frames are pooled.
    """
    window = Window.partitionBy("symbol", isnull(col_name)).orderBy("date")
    frames = {
        f"{col_name}_in": window.rowsBetween(-NUM_NEIGHBOURS, -1),
        f"{col_name}_out": window.rowsBetween(1, NUM_NEIGHBOURS),
    }
    with_neighbours = log_bars.withColumns(
        {side: collect_list(col_name).over(frame) for side, frame in frames.items()}
    )
    has_full_frames = least(*map(size, frames)) == NUM_NEIGHBOURS
    pooled = concat(*frames, array(col_name))
    medians = {
        side: _median(when(has_full_frames, col(side)).otherwise(pooled))
        for side in frames
    }
    return with_neighbours.withColumns(
        {side: col(col_name) - median for side, median in medians.items()}
    )


def _median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values), 1))


def _spike_magnitude(col_name: str) -> Column:
    """Return the smaller absolute deviation from the preceding and following medians, or null unless the signs agree."""
    before = col(f"{col_name}_in")
    after = col(f"{col_name}_out")
    return when(before * after > 0, least(F.abs(before), F.abs(after)))


def _shrunk_median(values: Column, prior: float, min_scale: float) -> Column:
    """Return the per-symbol median, shrunk towards ``prior`` for short histories and floored at ``min_scale``."""
    symbol_window = Window.partitionBy("symbol")
    n_bars = count(values).over(symbol_window)
    median = zeroifnull(F.median(values).over(symbol_window))
    return greatest(
        (n_bars * median + _PRIOR_BARS * prior) / (n_bars + _PRIOR_BARS), lit(min_scale)
    )
