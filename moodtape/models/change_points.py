"""Volatility change point detection using penalised optimal partitioning (Jackson et al., 2005).

Returns within a segment are modelled as Student's t with a constant scale. The heavy tails absorb
an isolated bad print without creating a new segment, so returns do not need to be winsorised.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, inline, pandas_udf, transform, when

from moodtape.models.histories import collect_return_histories

MIN_SEGMENT_LENGTH = 15
PENALTY = 3.0
DEGREES_OF_FREEDOM = 5
# Grid of candidate segment scales, about 17% apart, covering everything from a flat price to pure noise.
SCALES = np.geomspace(1e-6, 1e2, 120)


def volatility_change_points(
    prices: DataFrame, min_spell: int = MIN_SEGMENT_LENGTH, penalty: float = PENALTY
) -> DataFrame:
    """Return one row per symbol and change point, dated on the first day of the new segment.

    ``volatility_before`` and ``volatility_after`` are the root mean square returns of the adjacent segments,
    and ``turns`` labels the new regime as calm or turbulent. Each segment has at least ``min_spell`` returns,
    and a change point must improve twice the log-likelihood by ``penalty`` times the log of the series length.
    """

    @pandas_udf("array<struct<start: int, before: double, after: double>>")
    def detect_shifts_udf(histories: pd.Series) -> pd.Series:
        return histories.map(
            lambda returns: _detect_volatility_shifts(returns, min_spell, penalty)
        )

    histories = collect_return_histories(prices, 2 * min_spell).withColumn(
        "shifts", detect_shifts_udf("returns")
    )
    dated_shifts = transform(
        "shifts", lambda shift: shift.withField("date", get("dates", shift.start))
    )
    return histories.select("symbol", inline(dated_shifts)).select(
        "symbol",
        "date",
        col("before").alias("volatility_before"),
        col("after").alias("volatility_after"),
        when(col("after") > col("before"), "turbulent")
        .otherwise("calm")
        .alias("turns"),
    )


def compute_scale_costs(squared_returns: np.ndarray) -> np.ndarray:
    """Return twice the negative log-likelihood of each return at each of the ``SCALES``, up to a constant."""
    variances = SCALES**2
    return np.log(variances) + (DEGREES_OF_FREEDOM + 1) * np.log1p(
        squared_returns[:, None] / (DEGREES_OF_FREEDOM * variances)
    )


def find_change_points(
    squared_returns: np.ndarray, min_spell: int, penalty: float
) -> list[int]:
    """Return the start index of each segment after the first in the optimal segmentation. Runs in linear time."""
    n = len(squared_returns)
    cum_costs = np.vstack(
        [np.zeros(len(SCALES)), compute_scale_costs(squared_returns).cumsum(axis=0)]
    )
    cost = np.full(n + 1, np.inf)
    best_start_cost = np.full(len(SCALES), np.inf)
    cost[0] = 0.0
    # End positions less than ``min_spell`` apart cannot depend on each other, so solve them as one vectorised block.
    for first_end in range(min_spell, n + 1, min_spell):
        ends = np.arange(first_end, min(first_end + min_spell, n + 1))
        latest_starts = ends - min_spell
        start_costs = np.minimum(
            np.minimum.accumulate(cost[latest_starts, None] - cum_costs[latest_starts]),
            best_start_cost,
        )
        cost[ends], best_start_cost = (start_costs + cum_costs[ends]).min(
            axis=1
        ) + penalty * np.log(n), start_costs[-1]

    starts = [n]
    while end := starts[-1]:
        candidates = slice(end - min_spell + 1)
        starts.append(
            int(
                (
                    cost[candidates]
                    + (cum_costs[end] - cum_costs[candidates]).min(axis=1)
                ).argmin()
            )
        )
    return starts[-2:0:-1]


def _detect_volatility_shifts(
    returns: np.ndarray, min_spell: int, penalty: float
) -> list[dict]:
    squared_returns = np.square(returns)
    starts = find_change_points(squared_returns, min_spell, penalty)
    volatilities = [
        segment.mean() ** 0.5 for segment in np.split(squared_returns, starts)
    ]
    return [
        {"start": start, "before": volatilities[i], "after": volatilities[i + 1]}
        for i, start in enumerate(starts)
    ]
