"""Tests that sketches, samples and approximate searches stay within their error bounds of the exact result."""

import numpy as np
import pytest

from moodtape.operators import sketches, twins
from moodtape.queries import models, sentiment
from moodtape.queries.inputs import QueryInputs
from moodtape.queries.inputs_sql import BARS, DAILY_SCORES, REGIME_EXPR
from tests.builders import series
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def flood(spark):
    """Return 300,000 skewed rows in one month: three symbols hold 30%, 1% and 0.4%, and the rest are unique."""
    symbol_expr = """CASE WHEN id % 1000 < 300 THEN 'HOT' WHEN id % 1000 < 310 THEN ''
        WHEN id % 1000 < 314 THEN 'SMALL' ELSE string(id) END AS symbol"""
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01'"
    return spark.range(0, 300_000, 1, 6).selectExpr(
        symbol_expr, f"{timestamp_expr} AS date", f"{timestamp_expr} AS landed_at"
    )


def test_distinct_counts_per_period(spark, market_folder):
    sql = """SELECT period, count(*) AS rows, count(DISTINCT symbol) AS symbols,
            count(DISTINCT (symbol, date::DATE)) AS bars
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM price_bars)
        WHERE date IS NOT NULL GROUP BY period"""
    expected = {
        period: (
            n_rows,
            pytest.approx(n_symbols, rel=0.05, abs=2),
            pytest.approx(n_bars, rel=0.05, abs=2),
        )
        for period, n_rows, n_symbols, n_bars in run_sql(sql, market_folder)
        .to_pandas()
        .itertuples(index=False)
    }
    assert {
        row.period: row[1:]
        for row in models.approx_active_symbols(spark, market_folder).collect()
    } == expected


def test_distinct_counts_when_cardinality_exceeds_sketch_size(flood):
    estimates = [
        row.symbol_count for row in sketches.approx_active_symbols(flood).collect()
    ]
    assert estimates == [pytest.approx(205_803, rel=0.05)] * 3


def test_heavy_hitters_with_more_symbols_than_counters(flood):
    estimates = {
        row.symbol: row.estimated_rows
        for row in sketches.approx_heavy_symbols(flood).collect()
    }
    assert estimates == pytest.approx({"HOT": 90_000, "": 3_000}, abs=1_500)


def test_heavy_hitters_per_month(spark, market_folder):
    sql = """SELECT date_trunc('month', landed_at)::DATE AS month, symbol, count(*) AS rows,
        (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS total FROM price_bars GROUP BY 1, 2"""
    estimates = models.approx_heavy_symbols(spark, market_folder).toArrow().to_pandas()
    merged = run_sql(sql, market_folder).to_pandas().merge(estimates, "outer")
    reported = merged.dropna()
    share = merged.rows / merged.total
    assert (
        share[merged.estimated_rows.isna()].max() < 0.01
        and share[reported.index].min() >= 0.005
    )
    assert (
        len(reported) == len(estimates)
        and (reported.month_rows == reported.total).all()
    )
    assert (
        abs(reported.estimated_rows - reported.rows) <= 0.005 * reported.total
    ).all()


def test_quantiles_are_within_rank_error_bound(spark, market_folder):
    bars_with_volatility = (
        QueryInputs(spark, market_folder)
        .featured_bars.toArrow()
        .to_pandas()
        .dropna(subset="volatility")
    )
    by_month = bars_with_volatility.volatility.groupby(
        [date.replace(day=1) for date in bars_with_volatility.date]
    )
    sorted_by_month = {month: np.sort(values) for month, values in by_month}
    estimates = models.approx_volatility_quantiles(spark, market_folder).collect()
    assert {row.month: row.value_count for row in estimates} == {
        month: len(values) for month, values in sorted_by_month.items()
    }
    for row in estimates:
        for name, fraction in sketches.QUANTILES.items():
            ranks = [
                np.floor((fraction - 0.002) * row.value_count),
                np.ceil((fraction + 0.002) * row.value_count),
            ]
            low, high = sorted_by_month[row.month][
                np.clip(ranks, 1, row.value_count).astype(int) - 1
            ]
            assert low <= row[name] <= high


def find_correlated_pairs(symbols, profiles):
    corr = np.corrcoef(profiles)
    return {
        (symbols[a], symbols[b]): corr[a, b]
        for a, b in zip(*np.nonzero(np.triu(corr >= 0.95, 1)))
    }


def test_correlated_pairs_match_brute_force_on_market_data(
    spark, market_folder, market_profiles
):
    expected = find_correlated_pairs(market_profiles.index, market_profiles.to_numpy())
    actual = {
        row[:2]: row.corr
        for row in models.approx_correlated_pairs(spark, market_folder).collect()
    }
    assert expected and actual == pytest.approx(expected)


def test_correlated_pairs_near_threshold_and_with_many_duplicates(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(0, 0.02, (200, 91))
    profiles = np.vstack(
        [base, base + rng.normal(0, 0.0064, base.shape), np.tile(base[0], (40, 1))]
    )
    symbols = [f"S{n:03}" for n in range(len(profiles))]
    ineligible_profiles = {"FLAT": [0.01] * 91, "SHORT": base[1][:59]}
    returns_df = series(
        spark, "returns double", dict(zip(symbols, profiles)) | ineligible_profiles
    )
    rows = twins.approx_correlated_pairs(returns_df, block_symbols=16).collect()
    expected = find_correlated_pairs(symbols, profiles)
    actual = {row[:2]: row.corr for row in rows}
    borderline = {pair for pair, corr in expected.items() if corr < 0.99}
    assert len(actual) == len(rows) and actual == pytest.approx(
        {pair: expected[pair] for pair in actual}
    )
    assert len(borderline) > 50 and len(expected) - len(actual) <= 0.02 * len(
        borderline
    )


def test_stratified_sample_is_representative_and_deterministic(spark, market_folder):
    sql = f"""SELECT symbol, date, {REGIME_EXPR} AS regime, fear_greed, close
        FROM {BARS} JOIN {DAILY_SCORES} USING (date) WHERE close IS NOT NULL"""
    population = run_sql(sql, market_folder).to_pandas()
    sample, rerun_sample = (
        sentiment.sentiment_price_sample(spark, market_folder).toArrow().to_pandas()
        for _ in range(2)
    )
    assert len(sample.drop_duplicates().merge(population).merge(rerun_sample)) == len(
        sample
    )
    for regime, stratum in population.groupby("regime"):
        stratum_sample = sample[sample.regime == regime]
        assert len(stratum_sample) == min(1000, len(stratum)) and set(
            stratum_sample.regime_points
        ) == {len(stratum)}
        for name in ("close", "date"):
            ecdfs = [
                np.searchsorted(np.sort(pdf[name]), stratum[name], "right") / len(pdf)
                for pdf in (stratum_sample, stratum)
            ]
            assert np.abs(np.subtract(*ecdfs)).max() <= 0.08


def test_small_regime_is_sampled_in_full(spark, awkward_folder):
    sql = f"SELECT symbol, date FROM {BARS} JOIN {DAILY_SCORES} USING (date) WHERE close IS NOT NULL"
    sample_df = sentiment.sentiment_price_sample(spark, awkward_folder)
    assert_same_rows(sample_df.select("symbol", "date"), run_sql(sql, awkward_folder))
