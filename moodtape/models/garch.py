"""GARCH(1,1) with variance targeting (Bollerslev, 1986), fitted per symbol."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, pandas_udf, size

from moodtape.models.histories import collect_return_histories

MAX_PERSISTENCE = 0.99
# Coarse grid step, in hundredths. The search then refines around the best point in steps of 0.01.
COARSE_STEP = 5


class GarchFit(NamedTuple):
    log_likelihood: float
    alpha: float
    beta: float
    next_volatility: float


def conditional_volatility(prices: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return each symbol's maximum-likelihood ``alpha`` and ``beta`` and its one-step-ahead volatility forecast."""

    @pandas_udf(
        "log_likelihood double, alpha double, beta double, next_volatility double"
    )
    def fit_garch_udf(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_garch, histories), columns=GarchFit._fields)

    nonzero_histories = collect_return_histories(prices, min_returns).where(
        exists("returns", lambda value: value * value > 0)
    )
    fits = nonzero_histories.withColumns(
        {
            "return_count": size("returns").cast("bigint"),
            "fit": fit_garch_udf("returns"),
        }
    )
    return fits.select(
        "symbol",
        "return_count",
        "fit.alpha",
        "fit.beta",
        "fit.log_likelihood",
        "fit.next_volatility",
    )


def fit_garch(returns: np.ndarray) -> GarchFit:
    """Maximise the Gaussian likelihood of one return series, using grid search to avoid local optima."""
    squared_returns = np.square(returns)
    coarse_grid = np.arange(0, 100, COARSE_STEP) / 100
    coarse_fit = _grid_search(squared_returns, coarse_grid, coarse_grid)
    offsets = np.arange(1 - COARSE_STEP, COARSE_STEP)
    alphas, betas = (
        np.unique(np.maximum(round(100 * value) + offsets, 0))
        for value in (coarse_fit.alpha, coarse_fit.beta)
    )
    return _grid_search(squared_returns, alphas / 100, betas / 100)


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> GarchFit:
    """Return the best fit on the grid.

    The variance is the target plus alpha times the beta-decayed sum of past shocks, so that sum is
    computed only once per beta.
    """
    target_variance = squared_returns.mean()
    decayed_shocks = _decayed_sums(
        np.concatenate([[0.0], squared_returns - target_variance]), betas
    )
    alpha_idx, beta_idx = np.nonzero(alphas[:, None] + betas <= MAX_PERSISTENCE)
    variances = target_variance + alphas[alpha_idx, None] * decayed_shocks[beta_idx]
    log_likelihoods = -0.5 * (
        np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]
    ).sum(axis=1)
    best_idx = log_likelihoods.argmax()
    return GarchFit(
        log_likelihoods[best_idx],
        alphas[alpha_idx[best_idx]],
        betas[beta_idx[best_idx]],
        variances[best_idx, -1] ** 0.5,
    )


def _decayed_sums(values: np.ndarray, decays: np.ndarray) -> np.ndarray:
    """Compute ``s[t] = values[t] + decay * s[t - 1]`` for each decay, using a recursive-doubling prefix scan."""
    sums = np.tile(values, (len(decays), 1))
    offset = 1
    while offset < len(values):
        sums[:, offset:] += decays[:, None] ** offset * sums[:, :-offset]
        offset *= 2
    return sums
