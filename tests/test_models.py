"""Test models against brute-force references, injected signals and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from moodtape.models import (
    anomalies,
    change_points,
    clipping,
    clusters,
    forecasts,
    garch,
    portfolios,
    regression,
)
from moodtape.operators.features import add_features
from moodtape.queries import models, watchlists
from moodtape.queries.inputs import HOLDOUT_START
from moodtape.queries.inputs_sql import DAILY_SCORES
from moodtape.schemas import BAR_KEY, BARS_SCHEMA, SCORES_SCHEMA
from moodtape.sources.scratch import create_small_dataframe
from tests.builders import collect_column, day, series, collect_sorted_rows
from tests.compare import approx_row, assert_same_rows, run_sql

with_learnable_markets = pytest.mark.parametrize(
    "market_folder", ["simulated", "sample"], indirect=True
)


def to_sorted_pandas(df, *sort_cols):
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


@pytest.fixture
def market_scores(market_folder):
    return run_sql(f"SELECT * FROM {DAILY_SCORES}", market_folder).to_pandas()


@pytest.mark.parametrize(
    "values",
    [
        [*np.random.default_rng(0).pareto(0.8, 20_000), 0.0, -1.0],
        [*(1 + 1e-4 * np.random.default_rng(1).standard_t(2, 5_000))],
        [0.1] * 1000,
    ],
    ids=["heavy tail", "narrow", "constant"],
)
def test_sigma_clipping_matches_numpy_reference(spark, values):
    remaining, expected = np.array(values), []
    while not expected or expected[-1][-1]:
        threshold = remaining.mean() + 3 * remaining.std()
        expected.append(
            (
                len(expected) + 1,
                len(remaining),
                remaining.mean(),
                threshold,
                (remaining > threshold).sum(),
            )
        )
        remaining = remaining[remaining <= threshold]
    df = create_small_dataframe(
        spark, "volatility double", [(value,) for value in [*values, None]]
    ).repartition(3)
    assert collect_sorted_rows(clipping.sigma_clip_threshold(df)) == [
        approx(step, rel=1e-10) for step in expected
    ]


def test_factors_are_leading_eigenvectors(spark, market_folder, market_profiles):
    centred = market_profiles.sub(market_profiles.mean(axis=1), axis=0).to_numpy()
    normalized = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    second_moment = normalized.T @ normalized / len(normalized)
    factors = to_sorted_pandas(
        models.market_factors(spark, market_folder), "factor", "date"
    )
    loadings = factors.loading.to_numpy().reshape(3, -1)
    variance_shares = factors.variance_share.to_numpy()[::91]
    assert list(factors.date) == list(market_profiles.columns) * 3
    assert variance_shares == approx(np.linalg.eigvalsh(second_moment)[:-4:-1])
    assert loadings @ second_moment == approx(
        variance_shares[:, None] * loadings, abs=1e-10
    )
    assert loadings @ loadings.T == approx(np.eye(3), abs=1e-10)


def test_regression_matches_numpy_least_squares(
    spark, market_folder, market_bars, market_scores
):
    valid_bars = market_bars[
        market_bars.volatility.notna() & (market_bars.volume > 0)
    ].merge(market_scores)
    expected = []
    for symbol, bars in valid_bars.groupby("symbol"):
        if len(bars) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(bars)), bars.returns, bars.volatility, np.log(bars.volume)]
            )
            coefficients, rss, rank, _ = np.linalg.lstsq(design_matrix, bars.fear_greed)
            fit = (
                [*coefficients, 1 - rss[0] / len(bars) / bars.fear_greed.var(ddof=0)]
                if rank == 4
                else [None] * 5
            )
            expected.append(approx_row((symbol, len(bars), *fit), rel=1e-7))
    assert (
        collect_sorted_rows(models.confidence_regression(spark, market_folder))
        == expected
    )


def test_regression_returns_nulls_for_degenerate_inputs(spark):
    rng = np.random.default_rng(0)
    rows = [
        ("COLLINEAR", day(n), r, 3 * r + 0.1, n)
        for n, r in enumerate(rng.random(40), 1)
    ]
    rows += [
        ("FLAT VOLUME", day(n), rng.random(), rng.random(), 7) for n in range(1, 41)
    ]
    rows += [("ROUNDING", day(n), rng.random(), 0.1 * n / n, n) for n in range(1, 41)]
    rows += [
        ("FLAT SCORE", day(n), rng.random(), rng.random(), n) for n in range(41, 81)
    ]
    prices = create_small_dataframe(
        spark,
        "symbol string, date date, returns double, volatility double, volume long",
        rows,
    )
    scores = create_small_dataframe(
        spark,
        SCORES_SCHEMA,
        [(day(n), n * n % 17 if n <= 40 else 50) for n in range(1, 81)],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(regression.confidence_regression(prices, scores))
    ] == [(40, *[None] * 5)] * 4


def test_clusters_converge_and_beat_risk_quartile_baseline(
    spark, market_folder, market_bars
):
    result, rerun = (
        to_sorted_pandas(models.risk_return_clusters(spark, market_folder), "symbol")
        for _ in range(2)
    )
    medians = market_bars.groupby("symbol")[["volatility", "returns"]].median().dropna()
    assert result[["risk", "reward"]].to_numpy() == approx(medians.to_numpy())
    assert result.equals(rerun) and set(result.cluster) == {0, 1, 2, 3}

    points = ((medians - medians.mean()) / medians.std(ddof=0)).reset_index(drop=True)
    centroids = points.groupby(result.cluster).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        points.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_cluster == result.cluster).mean() >= 0.98
    model_inertia, baseline_inertia = (
        ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        for labels in (
            result.cluster,
            pd.qcut(result.risk.rank(method="first"), 4, labels=False),
        )
    )
    assert model_inertia <= baseline_inertia


@pytest.mark.parametrize(
    ("risks", "groups"),
    [([0.1] * 400 + [0.5, 0.6, 0.9], 4), ([0.1, 0.2], 2), ([0.1], 1)],
)
def test_distinct_points_get_separate_clusters(spark, risks, groups):
    prices = series(
        spark, "volatility double", {f"S{n}": [risk] for n, risk in enumerate(risks)}
    )
    result = clusters.risk_return_clusters(
        prices.withColumn("returns", lit(0.1))
    ).collect()
    assert (
        len({row.cluster for row in result})
        == len({(row.risk, row.cluster) for row in result})
        == groups
    )


def held_out(market_bars, target_col, horizon):
    target = market_bars.groupby("symbol")[target_col].shift(-horizon)
    bars = market_bars.assign(outcome=target).dropna(subset="volatility")
    return bars[bars.date < HOLDOUT_START], bars[
        bars.date >= HOLDOUT_START
    ].reset_index(drop=True)


@with_learnable_markets
def test_volatility_forecast_beats_naive_baselines(spark, market_folder, market_bars):
    train, holdout = held_out(market_bars, "volatility", 7)
    result = to_sorted_pandas(
        models.volatility_forecast(spark, market_folder), *BAR_KEY
    )
    assert (
        result[BAR_KEY].equals(holdout[BAR_KEY])
        and result.predicted.between(0, 1).all()
    )
    np.testing.assert_allclose(result.actual, holdout.outcome, atol=1e-12)
    predictions = result.predicted, result.volatility, train.volatility.median()
    model_error, *baseline_errors = (
        (result.actual - prediction).abs().median() for prediction in predictions
    )
    assert model_error < min(baseline_errors)


@with_learnable_markets
def test_large_move_classifier_beats_auc_and_brier_baselines(
    spark, market_folder, market_bars
):
    train, holdout = held_out(market_bars, "returns", 1)
    result = to_sorted_pandas(
        models.large_move_classifier(spark, market_folder), *BAR_KEY
    )
    assert (
        result[BAR_KEY].equals(holdout[BAR_KEY])
        and result.probability.between(0, 1).all()
    )
    has_label = holdout.outcome.notna()
    is_large = holdout.outcome[has_label].abs() > 0.05
    probability = result.probability[has_label]
    assert (
        result.large_move.notna().equals(has_label)
        and (result.large_move[has_label] == is_large).all()
    )

    def compute_auc(score):
        return (score.rank()[is_large].mean() - (is_large.sum() + 1) / 2) / (
            ~is_large
        ).sum()

    assert compute_auc(probability) >= compute_auc(holdout.volatility[has_label])
    assert ((probability - is_large) ** 2).mean() < (
        ((train.outcome.dropna().abs() > 0.05).mean() - is_large) ** 2
    ).mean()


@with_learnable_markets
def test_nowcast_beats_mean_score_baseline(
    spark, market_folder, market_bars, market_scores
):
    result = to_sorted_pandas(models.sentiment_nowcast(spark, market_folder), "date")
    assert list(result.date) == sorted(
        set(market_bars.date[market_bars.date >= HOLDOUT_START])
    )
    assert result.estimate.between(0, 100).all()
    train_mean = market_scores.fear_greed[market_scores.date < HOLDOUT_START].mean()
    assert (result.estimate - result.fear_greed).abs().mean() <= 0.9 * (
        train_mean - result.fear_greed
    ).abs().mean()


def test_predictions_do_not_leak_future_bars_or_holdout_scores(awkward):
    up_to_cutoff = col("date") <= "2025-07-03"

    def predict_all(bars, scores):
        prices = add_features(bars)
        return [
            forecasts.volatility_forecast(prices, HOLDOUT_START).drop("actual"),
            forecasts.large_move_classifier(prices, HOLDOUT_START).drop("large_move"),
            forecasts.sentiment_nowcast(prices, scores, HOLDOUT_START).drop(
                "fear_greed"
            ),
        ]

    truncated_dfs = predict_all(
        awkward.bars.where(up_to_cutoff),
        awkward.scores.where(col("date") < HOLDOUT_START),
    )
    for full_df, truncated_df in zip(
        predict_all(awkward.bars, awkward.scores), truncated_dfs
    ):
        assert_same_rows(full_df.where(up_to_cutoff), truncated_df)


@pytest.mark.parametrize(
    "cutoff", [day(1), day(17)], ids=["nothing to learn", "constant features"]
)
def test_models_predict_with_empty_or_constant_training_data(spark, cutoff):
    prices = series(
        spark, "volatility double", {"A": np.linspace(0.1, 0.2, 30)}
    ).withColumn("returns", lit(0.0))
    scores = create_small_dataframe(
        spark, SCORES_SCHEMA, [(day(n), n) for n in range(1, 31)]
    )
    for values, upper_bound in [
        (collect_column(forecasts.volatility_forecast(prices, cutoff), "predicted"), 1),
        (
            collect_column(
                forecasts.large_move_classifier(prices, cutoff), "probability"
            ),
            1,
        ),
        (
            collect_column(
                forecasts.sentiment_nowcast(prices, scores, cutoff), "estimate"
            ),
            100,
        ),
    ]:
        assert values and all(0 <= value <= upper_bound for value in values)


def compute_reference_garch(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood = log_likelihood - 0.5 * (np.log(variance) + value**2 / variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_likelihood_matches_or_beats_grid_search(
    spark, market_folder, market_bars
):
    histories = {
        symbol: returns.dropna().to_numpy()
        for symbol, returns in market_bars.groupby("symbol").returns
    }
    fits = models.conditional_volatility(spark, market_folder).collect()
    assert {fit[:2] for fit in fits} == {
        (s, len(r)) for s, r in histories.items() if len(r) >= 100 and r.any()
    }
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    for fit in fits:
        returns = histories[fit.symbol]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
        assert (fit.log_likelihood, fit.next_volatility) == approx(
            compute_reference_garch(returns, fit.alpha, fit.beta)
        )
        assert (
            fit.log_likelihood
            >= compute_reference_garch(returns, *grid)[0].max() - 1e-6
        )


def test_garch_skips_flat_and_short_histories(spark):
    returns = {
        "FLAT": [0] * 120,
        "SHORT": [0.1] * 99 + [None],
        "ONE JUMP": [0] * 99 + [9],
    }
    prices = series(spark, "returns double", returns)
    assert collect_column(
        garch.conditional_volatility(prices), "symbol", ["symbol"]
    ) == ["ONE JUMP"]


def test_flags_only_injected_anomalies(spark):
    rng, rows = np.random.default_rng(0), []
    for symbol, volatility in (("CALM", 0.001), ("WILD", 0.08)):
        closes = 100 * np.exp(rng.normal(0, volatility, 300).cumsum())
        closes[200:] *= 3
        rows += [
            [
                symbol,
                day(n),
                c,
                c * (1 + volatility),
                c * (1 - volatility),
                c,
                int(rng.lognormal(14, 0.3)),
            ]
            for n, c in enumerate(closes)
        ]
    # Inject errors: whole bars off by 10%, a wrong open, a volume spike, and invalid values left to rule-based checks.
    for index in (50, 350):
        rows[index][2:6] = [1.1 * price for price in rows[index][2:6]]
    rows[400][2] *= 10
    rows[450][6] *= 1000
    rows[460][2:] = [None, 0, -1, None, 0]
    scored_df = anomalies.bar_anomaly_scores(
        create_small_dataframe(
            spark, BARS_SCHEMA, [*rows, ("ONE", day(0), 1, 1, 1, 1, 1)]
        )
    )
    assert scored_df.where("anomaly_score >= 0").count() == len(rows) + 1
    assert collect_sorted_rows(
        scored_df.where("is_anomaly").select(*BAR_KEY, "signal")
    ) == [
        ("CALM", day(50), "price_spike"),
        ("WILD", day(100), "outside_range"),
        ("WILD", day(150), "volume_spike"),
    ]


def test_flags_consecutive_price_spikes_but_not_adjacent_valid_bars(spark):
    closes = 100 * np.exp(np.random.default_rng(1).normal(0, 0.02, 60).cumsum())
    # Inject 10x price spikes: on consecutive bars, before the latest bar, before a null, and at both ends.
    spike_days = {"PAIR": [30, 31], "NEWEST": [58], "NULL": [30], "ENDS": [0, 58, 59]}
    rows = [
        (
            symbol,
            day(n),
            *[None if (symbol, n) == ("NULL", 32) else close * (10 if n in days else 1)]
            * 4,
            1000,
        )
        for symbol, days in spike_days.items()
        for n, close in enumerate(closes)
    ]
    flagged_df = (
        anomalies.bar_anomaly_scores(create_small_dataframe(spark, BARS_SCHEMA, rows))
        .where("is_anomaly")
        .select(BAR_KEY)
    )
    assert collect_sorted_rows(flagged_df) == sorted(
        (symbol, day(n)) for symbol, days in spike_days.items() for n in days
    )


def test_detects_short_regimes_and_their_volatility_in_long_histories(spark):
    rng, returns = np.random.default_rng(0), {}
    for length, base_volatility in [(15, 0.01), (40, 0.01), (40, 0.0)]:
        for trial in range(10):
            volatilities = np.repeat(
                [base_volatility, 0.1, base_volatility], [1000, length, 1190 - length]
            )
            returns[f"{length} {base_volatility} {trial}"] = (
                rng.standard_normal(2190) * volatilities
            )
    shifts = to_sorted_pandas(
        change_points.volatility_change_points(
            series(spark, "returns double", returns)
        ),
        *BAR_KEY,
    )
    for symbol, history in returns.items():
        symbol_shifts, length = shifts[shifts.symbol == symbol], int(symbol.split()[0])
        start, end = ((date - day(1)).days for date in symbol_shifts.date)
        assert (start, end) == approx((1000, 1000 + length), abs=5)
        assert symbol_shifts.volatility_after.iloc[0] == approx(
            np.mean(history[start:end] ** 2) ** 0.5
        )
        assert symbol_shifts.volatility_after.iloc[0] == approx(
            np.mean(history[1000 : 1000 + length] ** 2) ** 0.5, rel=0.12
        )


def test_detects_injected_volatility_shifts(spark):
    noise = np.random.default_rng(0).standard_normal(450)
    returns = {
        "SHIFTING": noise * np.repeat([0.01, 0.05, 0.01], 150),
        "STEADY": noise * 0.02,
        "BAD PRINT": [*(noise[:200] * 0.02), 9.0, -0.9, None, *(noise[200:] * 0.02)],
        "FLAT": [0] * 100,
        "SHORT": noise[:20],
    }
    shifts = to_sorted_pandas(
        change_points.volatility_change_points(
            series(spark, "returns double", returns)
        ),
        *BAR_KEY,
    )
    assert list(zip(shifts.symbol, shifts.turns)) == [
        ("SHIFTING", "turbulent"),
        ("SHIFTING", "calm"),
    ]
    assert [(date - day(0)).days for date in shifts.date] == approx([151, 301], abs=5)
    assert list(shifts.volatility_after) == approx([0.05, 0.01], rel=0.2)


def test_change_points_match_exhaustive_search():
    squared_returns = (
        np.random.default_rng(2).standard_normal(24) * np.repeat([1, 6, 1, 9], 6)
    ) ** 2

    def generate_segmentations(start):
        yield []
        for split_point in range(start + 4, len(squared_returns) - 3):
            yield from (
                [split_point, *rest] for rest in generate_segmentations(split_point)
            )

    def compute_cost(split_points):
        segments = np.split(
            change_points.compute_scale_costs(squared_returns), split_points
        )
        return sum(
            segment.sum(axis=0).min() + np.log(len(squared_returns))
            for segment in segments
        )

    assert change_points.find_change_points(
        squared_returns, min_spell=4, penalty=1
    ) == min(generate_segmentations(0), key=compute_cost)


def test_forecast_does_not_cap_extreme_volatility(spark):
    prices = series(spark, "volatility double", {"A": [3.0] * 40}).withColumn(
        "returns", lit(2.0)
    )
    assert collect_column(
        forecasts.volatility_forecast(prices, day(39)), "predicted"
    ) == approx([3.0, 3.0])


def test_min_norm_weights_match_analytical_solution():
    # Uncorrelated assets get inverse-variance weights (1 and 1/4); a riskier multiple of the first gets zero weight.
    assert portfolios.min_norm_weights(
        np.array([[1.0, 0], [0, 2], [3, 0]]), 1e-9
    ) == approx([0.8, 0.2, 0])


@pytest.mark.parametrize("size", [1, 3, 60, 400])
def test_min_norm_weights_are_feasible_and_optimal(size):
    rng = np.random.default_rng(size)
    points = (
        rng.standard_normal((size, 91)) + rng.standard_normal(91) / 2
    ) * rng.lognormal(0, 2, (size, 1))
    points = np.vstack([points, points[:2]])
    weights = portfolios.min_norm_weights(points, 1e-7)
    portfolio = weights @ points
    assert weights.min() >= 0 and weights.sum() == approx(1, abs=1e-12)
    assert (
        np.linalg.norm(portfolio)
        - max((points @ portfolio).min() / np.linalg.norm(portfolio), 0)
        <= 1e-6
    )


def test_watchlist_weights_are_feasible_and_optimal(spark, market_folder, market_bars):
    days = pd.date_range(end=market_bars.date.max(), periods=91).date
    returns = market_bars.pivot(
        index="symbol", columns="date", values="returns"
    ).reindex(columns=days)
    profiles = returns.dropna(thresh=60).fillna(0)
    sql = "SELECT DISTINCT watchlist_id, unnest(symbols) AS symbol FROM watchlists"
    members = run_sql(sql, market_folder).to_pandas()
    result = to_sorted_pandas(
        watchlists.watchlist_min_risk_weights(spark, market_folder), "watchlist_id"
    )
    assert (
        len(result)
        == len(result.merge(members))
        == members.symbol.isin(profiles.index).sum()
        > 0
    )
    for _, holdings in result.groupby("watchlist_id"):
        asset_returns = profiles.loc[holdings.symbol].to_numpy()
        weights = holdings.weight.to_numpy()
        risk = (weights @ asset_returns).std(ddof=1)
        equal_weight_risk = asset_returns.mean(axis=0).std(ddof=1)
        assert weights.min() >= 0 and weights.sum() == approx(1, abs=1e-9)
        assert np.allclose(holdings.risk, risk) and np.allclose(
            holdings.equal_risk, equal_weight_risk
        )
        # The smallest covariance of an asset with this portfolio, divided by its risk, is a lower bound on optimal risk.
        assert (
            risk**2 - (np.atleast_2d(np.cov(asset_returns)) @ weights).min()
            <= risk * 1e-4 * equal_weight_risk + 1e-15
        )
