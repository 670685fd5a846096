"""Unit tests for individual operators on small inputs."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from moodtape.operators import assets, audit_rules, features, market, scope
from moodtape.operators.bars import get_first_bars, normalize_prices, union_prices
from moodtape.operators.scores import join_sentiment
from moodtape.operators.series import (
    sort_chronologically,
    get_latest_value,
    compute_pct_change,
    compute_trailing_mean,
)
from moodtape.schemas import AUDIT_LOG, FEATURE_COLUMNS, SCORES_SCHEMA
from moodtape.sources.scratch import create_small_dataframe
from tests.builders import collect_column, day, series, collect_sorted_rows
from tests.compare import assert_same_rows


def test_single_ticker_feeds_are_normalized_and_unioned_by_name(spark):
    evening = datetime(2024, 1, 1, 23)
    first_df = create_small_dataframe(
        spark,
        "Date timestamp_ntz, Close float, Volume double",
        [(evening, 2.0, np.nan)],
    )
    second_df = create_small_dataframe(
        spark, "Open double, Date string", [(np.inf, "2024-01-02")]
    )
    union_df = union_prices(
        normalize_prices(first_df, "A"), normalize_prices(second_df, "B")
    )
    assert union_df.columns == ["date", "close", "volume", "symbol", "open"]
    assert collect_sorted_rows(union_df) == [
        (day(1), 2.0, None, "A", None),
        (day(2), None, None, "B", None),
    ]


def test_bar_deduplication_is_idempotent(awkward):
    assert_same_rows(get_first_bars(awkward.bars), awkward.bars)


def test_daily_returns_forward_fill_missing_close(spark):
    bars = series(spark, "close double", {"A": [100, None, 110]})
    assert collect_column(features.add_daily_returns(bars), "returns") == approx(
        [None, 0, 0.1]
    )
    assert collect_column(features.add_daily_returns(bars, pad=False), "returns") == [
        None,
        None,
        None,
    ]


def test_volume_change_is_null_when_previous_volume_is_zero(spark):
    assert (
        collect_column(
            features.volume_change(series(spark, "volume long", {"A": [0, 0, 5]})),
            "volume_change",
        )
        == [None] * 3
    )


def test_volatility_requires_seven_returns(spark):
    bars = series(spark, "close double", {"SEVEN": range(1, 8), "EIGHT": range(1, 9)})
    volatility_df = features.add_rolling_volatility(
        features.add_daily_returns(bars)
    ).dropna(subset=["volatility"])
    assert collect_sorted_rows(volatility_df.select("symbol", "date")) == [
        ("EIGHT", day(8))
    ]


def test_features_match_pandas(awkward):
    bars = awkward.featured_bars.toArrow().to_pandas().sort_values(["symbol", "date"])
    for _, history in bars.groupby("symbol"):
        changes = (
            history[["close", "volume"]]
            .ffill()
            .pct_change(fill_method=None)
            .replace([np.inf, -np.inf], np.nan)
        )
        expected = np.column_stack(
            [changes.close, changes.close.rolling(7).std(), changes.volume]
        )
        np.testing.assert_allclose(
            history[FEATURE_COLUMNS], expected, rtol=1e-7, atol=1e-9
        )


@pytest.mark.parametrize("cut", ["2025-04-03", "2025-05-21", "2025-07-15"])
def test_incremental_features_match_full_recompute(awkward, cut):
    full_df = awkward.featured_bars
    after_cutoff = col("date") > cut
    incremental_df = features.compute_incremental_features(
        awkward.bars, features.history_tails(full_df.where(~after_cutoff))
    )
    assert_same_rows(incremental_df.drop("mark"), full_df.where(after_cutoff))


def test_history_tails_retain_last_close_across_long_null_gap(spark):
    bars = series(spark, "close double", {"A": [100, *[None] * 20, 150]})
    bars = bars.withColumn("volume", col("close").cast("long"))
    tails = features.history_tails(
        features.add_features(bars.where(col("date") < day(22)))
    )
    (bar,) = features.compute_incremental_features(bars, tails).collect()
    assert (tails.count(), bar.mark, bar.returns, bar.volume_change) == (
        6,
        day(21),
        0.5,
        0.5,
    )


def test_audit_detects_join_fan_out_from_duplicate_scores(spark):
    bars = series(spark, "close double", {"A": [1], "B": [1]})
    joined_df = join_sentiment(
        bars, create_small_dataframe(spark, SCORES_SCHEMA, [(day(1), 40), (day(1), 40)])
    )
    assert joined_df.count() == 4
    assert audit_rules.audit_duplicates(joined_df).first()[1:] == (2, 2)


def test_single_symbol_gap_fails_consistency_audit_but_not_missing_dates_audit(spark):
    bars = series(spark, "close double", {"A": [1, 1, 1], "B": [1, None, 1]}).dropna()
    assert audit_rules.audit_missing_dates(bars).first().issues_found == 0
    assert audit_rules.audit_consistency(bars).first().issues_found == 1


def test_lookback_bounds_are_inclusive(spark):
    bars = series(spark, "close double", {"A": range(200)})
    assert [scope.filter_lookback(bars, days).count() for days in (90, None, 0)] == [
        91,
        200,
        200,
    ]
    assert scope.filter_lookback(bars, 10, anchor=day(205)).count() == 6


def test_symbol_filter_requires_exact_match(spark):
    bars = series(spark, "close double", {"A": [1], "a": [1], "A ": [1]})
    assert collect_column(scope.filter_symbols(bars, ["A", "A"]), "symbol") == ["A"]
    assert scope.filter_symbols(bars, []).collect() == []


@pytest.mark.parametrize(
    ("momentum_days", "base"), [(3, 19), (7, 19), (30, 16), (90, 8)]
)
def test_health_kpi_lags_one_observation_per_momentum_week(spark, momentum_days, base):
    df = series(spark, "market_health double", {"A": range(1, 21)})
    df = df.withColumns({"volume": lit(1), "volatility": lit(0.1)})
    assert market.kpi_health(df, momentum_days).first().change_pct == approx(
        (20 / base - 1) * 100
    )


def test_trailing_series_metrics_handle_nulls(spark):
    df = series(spark, "close double", {"A": [50, 2, None, 3, None]})
    assert get_latest_value(df, "close").first() == (day(5), None)
    assert compute_trailing_mean(df, "close", 4).first() == ("A", 2.5)
    assert compute_pct_change(df, "close", 1).first() == (3, 50, day(4), day(2))
    assert compute_pct_change(df, "close", 3).first() == (3, None, day(4), None)


def test_window_return_handles_short_histories_and_null_or_zero_closes(spark):
    bars = series(
        spark, "close double", {"ONE": [5], "NULL": [None, 5], "ZERO": [0, 5]}
    )
    assert collect_column(
        assets.window_return(bars, [7]), "window_return", ["symbol"]
    ) == [None, 0, None]


def test_daily_volume_is_zero_when_all_volumes_are_null(spark):
    df = series(spark, "volume long", {"A": [None]}).withColumns(
        {"market_health": lit(0), "volatility": lit(0)}
    )
    assert market.daily_volume(df).first().total_volume == 0


def test_concentration_threshold_is_inclusive_and_exact_for_large_volumes(spark):
    bars = series(
        spark, "volume long", {"A": [9 * 10**17, 9 * 10**17], "B": [10**17, 10**17 + 1]}
    )
    assert collect_column(
        market.compute_liquidity_concentration(bars), "symbols_for_90"
    ) == [1, 2]


def test_drawdown_uses_earliest_peak_and_trough(spark):
    bars = series(spark, "close double", {"A": [10, 10, 5, -1, 10, 5], "UP": [1, 2]})
    assert collect_sorted_rows(assets.max_drawdown(bars)) == [
        ("A", 0.5, day(1), day(3), day(5)),
        ("UP", 0, None, None, None),
    ]


def test_chronological_view_and_symbol_list_are_sorted(awkward):
    keys = [
        (row.date, row.symbol) for row in sort_chronologically(awkward.bars).collect()
    ]
    symbols = [row.symbol for row in scope.list_symbols(awkward.bars).collect()]
    assert keys == sorted(keys)
    assert symbols == sorted({symbol for _, symbol in keys})
