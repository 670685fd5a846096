"""Test metrics against hand-calculated values for two symbols over ten days."""

from datetime import datetime

import pytest
from pytest import approx

from moodtape.operators import assets, audit_rules, market, sentiment
from moodtape.operators.bars import get_first_bars
from moodtape.operators.features import add_features
from moodtape.operators.scores import build_combined_metrics
from moodtape.sources.scratch import materialize, create_small_dataframe
from tests.builders import day, collect_sorted_rows
from tests.compare import approx_row

DELIVERIES = [
    ("A", 1, 100.0, 1000),
    ("A", 2, 110.0, 2000),
    ("A", 3, 99.0, 0),
    ("A", 4, 99.0, 500),
    ("A", 5, 108.9, 0),
    ("A", 6, 98.01, 0),
    ("A", 7, 107.811, 1000),
    ("A", 8, 107.811, 1000),
    ("A", 10, 215.622, 3000),
    ("B", 7, 0.0, 100),
    ("B", 8, 10.0, 100),
    ("B", 10, -5.0, 200),
    ("A", 2, 999.0, 9),
]
SCORES = {1: 20, 2: 25, 3: 46, 4: 54, 5: 55, 6: 75, 7: 76, 9: 101, 10: 80}


@pytest.fixture(scope="module")
def prices(spark):
    rows = [
        (seq, symbol, day(n), close, volume)
        for seq, (symbol, n, close, volume) in enumerate(DELIVERIES)
    ]
    raw_bars_df = create_small_dataframe(
        spark,
        "seq long, symbol string, date date, close double, volume long",
        reversed(rows),
    )
    return materialize(
        add_features(get_first_bars(raw_bars_df.repartition(5)).drop("seq"))
    )


@pytest.fixture(scope="module")
def scores(spark):
    return create_small_dataframe(
        spark,
        "date date, fear_greed int",
        [(day(n), score) for n, score in SCORES.items()],
    )


@pytest.fixture(scope="module")
def combined(prices, scores):
    return materialize(build_combined_metrics(prices, scores))


def test_combined_metrics_match_expected_values(combined):
    expected = [
        (None, None, None, 20, 200),
        (0.1, None, 1, 25, 500),
        (-0.1, None, -1, 46, 0),
        (0, None, None, 54, 270),
        (0.1, None, -1, 55, 0),
        (-0.1, None, None, 75, 0),
        (0.1, None, None, 76, 760),
        (0, 0.089974, 0, None, 455.0132),
        (1, 0.386683, 2, 80, 1471.9606),
        (None, None, None, 76, 76),
        (None, None, 0, None, 50),
        (-1.5, None, 1, 80, 160),
    ]
    assert [row[4:] for row in collect_sorted_rows(combined)] == [
        approx_row(row, rel=1e-5) for row in expected
    ]


def test_freshness_audit_passes_for_data_up_to_two_days_old(combined):
    assert audit_rules.audit_freshness(
        combined, datetime(2024, 1, 12, 23, 59, 59)
    ).first()[1:] == (2, 0)
    assert audit_rules.audit_freshness(combined, datetime(2024, 1, 1)).first()[1:] == (
        -9,
        0,
    )


def test_stddev_threshold_flags_fewer_outliers_than_variance_threshold(combined):
    (outlier,) = audit_rules.volatility_outliers(combined).collect()
    assert (outlier.spread, outlier.threshold) == (
        "variance",
        approx(0.304356, abs=1e-6),
    )
    assert (
        audit_rules.audit_volatility_outliers(combined, "stddev").first().issues_found
        == 0
    )


def test_negative_volatility_is_out_of_range(scores, combined):
    corrupted_df = combined.withColumn("volatility", -combined.volatility)
    assert audit_rules.audit_value_ranges(scores, corrupted_df).first()[1:] == (2, 3)


def test_scorecard_excludes_symbol_with_zero_starting_price(combined):
    expected = ("A", 117.8, 215.622, 0.238328, 1471.9606, 3000)
    assert collect_sorted_rows(assets.asset_scorecard(combined, days=7)) == [
        approx_row(expected, rel=1e-5)
    ]


def test_kpis_match_expected_values(combined, scores):
    kpi_dfs = [
        market.kpi_health(combined, momentum_days=7),
        market.kpi_volatility(combined),
        market.kpi_volume(combined),
        sentiment.kpi_sentiment(scores),
    ]
    expected = [
        (815.9803, 223.152, "$816"),
        (38.6683, None, "38.67%"),
        (3200, 540, "$3.2K"),
        (80, 220, "80/100"),
    ]
    actual = [
        tuple(kpi_df.select("value", "change_pct", "caption").first())
        for kpi_df in kpi_dfs
    ]
    assert actual == [approx_row(row, rel=1e-5) for row in expected]


def test_sentiment_summary_and_price_correlation(combined, scores):
    assert collect_sorted_rows(sentiment.sentiment_summary(scores)) == [
        approx_row((80, 59.1111, 220, "Extreme greed"), rel=1e-5)
    ]
    overlay_df = sentiment.sentiment_overlay(combined, scores)
    assert sentiment.compute_sentiment_price_corr(overlay_df).first().corr == approx(
        -0.139787, abs=1e-6
    )
