"""Portfolio analytics for watchlists: minimum-variance weights and historical stress tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from moodtape.distributed.salting import HotKeys
from moodtape.distributed.tiles import to_numpy
from moodtape.operators.assets import compute_betas
from moodtape.operators.market import compute_market_returns
from moodtape.operators.profiles import fill_return_profiles
from moodtape.operators.watchlist_scopes import (
    WATCHLIST_ID,
    LISTINGS_PER_SLICE,
    explode_watchlists,
    compute_per_distinct_watchlist,
)
from moodtape.sources.scratch import materialize

RISK_TOLERANCE = 1e-6
NUM_SCENARIOS = 10
MIN_SCENARIO_RETURNS = 5

_MAX_STEPS = 10_000


def min_risk_weights(prices: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute the long-only ``weight`` per symbol that minimises each watchlist's ``risk``.

    Only symbols with a return profile are included. Risk is the sample standard deviation of the
    portfolio's daily returns; ``equal_risk`` is the risk of the equal-weighted portfolio. Each distinct
    set of symbols is solved once, directly from its profiles, without building a covariance matrix.
    """

    @arrow_udf("struct<weights: array<double>, risk: double, equal_risk: double>")
    def solve_udf(portfolios: pa.Array) -> pa.Array:
        return pa.array(
            [_solve_min_risk(to_numpy(profiles.values)) for profiles in portfolios]
        )

    def compute_weights(distinct_watchlists: DataFrame) -> DataFrame:
        listings = explode_watchlists(distinct_watchlists)
        profiles = fill_return_profiles(prices, keep_constant=True)
        holdings = HotKeys(listings, "symbol", LISTINGS_PER_SLICE).join(
            listings, profiles, [WATCHLIST_ID]
        )
        # Each watchlist's symbols came from a single input row, which bounds the size of this collect_list.
        grouped_holdings = holdings.groupBy(WATCHLIST_ID).agg(
            sort_array(collect_list(struct("symbol", "profile"))).alias("held")
        )
        solutions = materialize(
            grouped_holdings.select(
                WATCHLIST_ID, "held.symbol", solve_udf("held.profile").alias("solution")
            )
        )
        symbol_weights = inline(arrays_zip("symbol", "solution.weights")).alias(
            "symbol", "weight"
        )
        return solutions.select(
            WATCHLIST_ID, symbol_weights, "solution.risk", "solution.equal_risk"
        )

    return compute_per_distinct_watchlist(
        watchlists, compute_weights, by_lookback=False
    )


def stress_test(
    prices: DataFrame, watchlists: DataFrame, num_scenarios: int = NUM_SCENARIOS
) -> DataFrame:
    """Compute each watchlist's equal-weighted ``loss`` on each of the days with the lowest market return.

    A missing return is imputed as the symbol's beta times the market return, with beta defaulting
    to 1. Shocks are computed once per symbol before the join to the watchlists.
    """
    returns = materialize(prices.select("symbol", "date", "returns"))
    market_returns = materialize(
        compute_market_returns(returns, count("*").alias("return_count"))
    )
    eligible_days = market_returns.filter(col("return_count") >= MIN_SCENARIO_RETURNS)
    worst_days = eligible_days.orderBy("market_return", "date").limit(num_scenarios)
    scenario_array = worst_days.agg(
        collect_list(struct("date", "market_return"))
    ).scalar()

    symbol_betas = (
        returns.select("symbol")
        .distinct()
        .join(compute_betas(returns, market_returns), "symbol", "left")
    )
    symbol_scenarios = symbol_betas.withColumn("days", scenario_array).select(
        "symbol", "beta", inline("days")
    )
    observed_returns = returns.join(broadcast(worst_days), "date", "left_semi")
    shock = coalesce("returns", coalesce("beta", lit(1.0)) * col("market_return"))
    shocks = symbol_scenarios.join(
        observed_returns, ["symbol", "date"], "left"
    ).withColumn("shock", shock)

    listings = explode_watchlists(watchlists)
    holdings = HotKeys(listings, "symbol", LISTINGS_PER_SLICE).join(
        listings, shocks, [WATCHLIST_ID]
    )
    return holdings.groupBy(WATCHLIST_ID, "date", "market_return").agg(
        count("*").alias("symbol_count"),
        count_if(isnull("returns")).alias("estimated_count"),
        (-avg("shock")).alias("loss"),
    )


def min_norm_weights(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of ``points`` (Wolfe, 1976).

    Each iteration adds the point with the smallest dot product with the current solution to the active
    set, moves to the minimum-norm combination of that set, and drops any point whose weight reaches 0.
    The resulting norm is within ``tolerance`` of the minimum.
    """
    active = np.array([np.linalg.norm(points, axis=1).argmin()])
    weights = np.ones(1)
    for _ in range(_MAX_STEPS):
        solution = weights @ points[active]
        norm = np.linalg.norm(solution)
        dot_products = points @ solution
        if (
            norm <= tolerance
            or norm - dot_products.min() / norm <= tolerance
            or dot_products.argmin() in active
        ):
            break
        active = np.append(active, dot_products.argmin())
        weights = np.append(weights, 0.0)
        while (affine_weights := _affine_min_norm_weights(points[active])).min() < 0:
            negative_idx = np.flatnonzero(affine_weights < 0)
            step_sizes = (
                weights[negative_idx] / (weights - affine_weights)[negative_idx]
            )
            weights = (weights + step_sizes.min() * (affine_weights - weights)).clip(0)
            drop_idx = negative_idx[step_sizes.argmin()]
            active = np.delete(active, drop_idx)
            weights = np.delete(weights, drop_idx)
        weights = affine_weights
    return np.bincount(active, weights, len(points))


def _affine_min_norm_weights(points: np.ndarray) -> np.ndarray:
    other_weights = np.linalg.lstsq((points[1:] - points[0]).T, -points[0])[0]
    return np.concatenate([[1 - other_weights.sum()], other_weights])


def _solve_min_risk(profiles: np.ndarray) -> dict:
    """Solve for minimum-risk weights, centring and scaling profiles so that a portfolio's norm equals its risk."""
    points = (profiles - profiles.mean(axis=1, keepdims=True)) / (
        profiles.shape[1] - 1
    ) ** 0.5
    equal_risk = np.linalg.norm(points.mean(axis=0))
    weights = min_norm_weights(points, RISK_TOLERANCE * equal_risk + 1e-12)
    return {
        "weights": weights,
        "risk": np.linalg.norm(weights @ points),
        "equal_risk": equal_risk,
    }
