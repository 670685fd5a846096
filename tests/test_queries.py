"""Compare each query that can be expressed in SQL with its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from moodtape.queries.catalog import QUERIES
from tests.awkward import write_feeds
from tests.compare import assert_same_rows, run_sql

# Reference SQL constants use the uppercased query name, except these, which are named after the default result.
SQL_NAMES = {
    "analyst_sql": "MONTHLY_OVERVIEW",
    "append_audit_log": "EARLIER_AUDITS",
    "overwrite_table": "NEWEST_SCORES",
    "publish_to_database": "FIRST_PUBLICATION_RECEIPT",
    "read_table": "PRICE_TABLE",
    "register_views": "UNSCORED_DAYS",
    "require_rows": "LOADABLE_BARS",
}
# These are checked against brute-force references or holdout data in test_estimates and test_models.
WITHOUT_SQL = {
    "approx_active_symbols",
    "approx_correlated_pairs",
    "approx_heavy_symbols",
    "approx_volatility_quantiles",
    "bar_anomaly_scores",
    "conditional_volatility",
    "confidence_regression",
    "large_move_classifier",
    "market_factors",
    "risk_return_clusters",
    "sentiment_nowcast",
    "sentiment_price_sample",
    "volatility_change_points",
    "volatility_forecast",
    "watchlist_min_risk_weights",
}
# Checked in test_release against the reference SQL of the reports it releases.
COMPOSITE = {"release_dashboard"}


def check(spark, name, folder):
    query = QUERIES[name]
    sql = getattr(
        import_module(f"{query.__module__}_sql"), SQL_NAMES.get(name, name.upper())
    )
    expected = run_sql(sql, folder)
    assert_same_rows(query(spark, folder), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_folder):
    """Yield a future for each selected query's check. Checks run concurrently because they mostly wait."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "awkward_checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check, spark, name, awkward_folder) for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in WITHOUT_SQL | COMPOSITE]
)
def test_query_matches_sql_on_edge_case_feeds(awkward_checks, name):
    assert awkward_checks[name].result() > 0


@pytest.mark.parametrize(
    "name",
    ["full_refresh", "refresh_from_responses", "run_audit", "executive_briefing"],
)
def test_query_matches_sql_on_typical_feeds(spark, small_folder, name):
    assert check(spark, name, small_folder) > 0


@pytest.mark.parametrize(
    "name",
    [
        "refresh_from_responses",
        "refresh_from_files",
        "watchlist_stress_test",
        "incremental_refresh",
        "run_audit",
        "null_profile",
        "correlation_matrix",
        "kpi_health",
        "symbol_coverage",
        "comovement_groups",
        "clipped_volatility_threshold",
        "stream_refresh",
    ],
)
def test_query_matches_sql_on_empty_feeds(spark, tmp_path, name):
    check(spark, name, write_feeds(tmp_path))


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_models_return_no_rows_on_empty_feeds(spark, tmp_path, name):
    assert QUERIES[name](spark, write_feeds(tmp_path)).collect() == []
