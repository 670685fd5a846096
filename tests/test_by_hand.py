"""End-to-end query tests on small synthetic feeds, checked against hand-computed values."""

from datetime import date, datetime, time

import pytest

from moodtape.plans.panels import PANELS, PanelSelection
from moodtape.queries.catalog import QUERIES
from moodtape.queries.inputs import QueryInputs
from tests.awkward import write_feeds
from tests.builders import day, collect_sorted_rows
from tests.compare import approx_row

# UP doubles every day. ZIG alternates between +25% and -20%. OLD stopped trading on day 3.
CLOSES = {
    "UP": [2.0**n for n in range(10)],
    "ZIG": [80.0, 100.0] * 5,
    "OLD": [50.0, 40.0, 60.0],
}
# Sample standard deviation of four returns of +0.25 and three of -0.2, or vice versa: 0.45 * sqrt(4 * 3 / (7 * 6)).
ZIG_VOLATILITY = 0.45 * (2 / 7) ** 0.5


def at(day_number, hour=0):
    return datetime.combine(day(day_number), time(hour))


def epoch_seconds(day_number):
    return 1704067200 + 86400 * (day_number - 1)


def deliveries(*bars):
    """Build price bar rows from (symbol, day, close[, landing day]) tuples. Volume is 100 times the day number."""
    return [
        (
            seq,
            symbol,
            at(n),
            close,
            close,
            close,
            close,
            100 * n,
            at(landing_day[0] if landing_day else n + 1),
        )
        for seq, (symbol, n, close, *landing_day) in enumerate(bars)
    ]


def build_price_histories(closes):
    return deliveries(
        *(
            (symbol, n, close)
            for symbol, series in closes.items()
            for n, close in enumerate(series, 1)
        )
    )


def assert_rows(df, expected):
    assert collect_sorted_rows(df) == [approx_row(row, 1e-9) for row in expected]


@pytest.fixture(scope="module")
def desk_folder(tmp_path_factory):
    """Write the shared input feeds, with sentiment scores rising from 10 on day 1 to 100 on day 10."""
    watchlists = [
        (1, None, ["ZIG", "UP", "OLD", "UP"], 5, 7),
        (2, None, ["GONE", "OLD"], None, 1),
        (3, None, [], 90, 30),
    ]
    return write_feeds(
        tmp_path_factory.mktemp("desk"),
        price_bars=build_price_histories(CLOSES),
        tracked_symbols=[(symbol,) for symbol in CLOSES],
        sentiment_feed=[(str(epoch_seconds(n)), str(10 * n)) for n in range(1, 11)],
        sentiment_payloads=[
            (
                1,
                at(12),
                1,
                200,
                f'{{"data": [{{"value": 3, "timestamp": {epoch_seconds(11)}}}]}}',
            )
        ],
        watchlists=watchlists,
    )


@pytest.fixture
def desk(spark, desk_folder):
    return lambda name: QUERIES[name](spark, desk_folder)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **feeds: QUERIES[name](spark, write_feeds(tmp_path, **feeds))


def test_executive_briefing(desk):
    # Watchlist 1 covers days 5 to 10, too few to compute a change in volatility or sentiment. Watchlist 2 ends on day 3.
    expected = [
        (1, "health", 1000 * (1 - ZIG_VOLATILITY / 2), (1000 / 810 - 1) * 100),
        (1, "sentiment", 100, None),
        (1, "volatility", 50 * ZIG_VOLATILITY, None),
        (1, "volume", 2000, 100),
        (2, "health", 90, 125),
        (2, "sentiment", 100, (100 / 30 - 1) * 100),
        (2, "volume", 300, None),
    ]
    assert_rows(desk("executive_briefing"), expected)


def test_briefing_captions(desk):
    assert collect_sorted_rows(
        desk("briefing_captions").filter("watchlist_id <> 2")
    ) == [
        (1, "health", "$880", "23.5% vs prior window"),
        (1, "sentiment", "100/100", None),
        (1, "sentiment_average", "75.0/100", None),
        (1, "volatility", "12.03%", None),
        (1, "volume", "$2.0K", "100.0% WoW"),
        (3, "sentiment_average", "55.0/100", "233.3%"),
    ]


def test_sentiment_views_report_latest_stored_score(desk):
    assert (
        desk("kpi_sentiment").first().value
        == desk("sentiment_summary").first().latest_score
        == 100
    )


def test_market_drivers(desk):
    # OLD's closes deviate from their mean by 0, -10 and 10, and its scores by -10, 0 and 10: correlation 100 / 200.
    expected = [
        ("close", 3, 1),
        ("fear_greed", 3, 0.5),
        ("market_health", 3, 500 / (200 * 9800 / 3) ** 0.5),
        ("returns", 2, 1),
        ("volatility", 0, None),
        ("volume", 3, 0.5),
        ("volume_change", 2, -1),
    ]
    drivers_df = desk("market_drivers").filter("metric_x = 'close'").drop("metric_x")
    assert_rows(drivers_df.filter("watchlist_id = 2").drop("watchlist_id"), expected)
    assert [
        row[2] for row in collect_sorted_rows(drivers_df.filter("watchlist_id <> 2"))
    ] == [12, 12, 12, 12, 6, 12, 12]


def test_sentiment_flow(desk):
    # Watchlist 1: twelve closes with sum 1,548 and sum of squares 398,640, paired with scores 50 to 100 per symbol.
    # Weighted by each score's deviation from the mean of 75, UP's closes sum to 16,080 and ZIG's to 300.
    pooled_corr = (16_080 + 300) / ((398_640 - 1548**2 / 12) * 3500) ** 0.5
    expected = [
        (1, 100, 75, None, "Extreme greed", pooled_corr),
        (2, 100, 55, 700 / 3, "Extreme greed", 0.5),
        (3, 100, 55, 700 / 3, "Extreme greed", None),
    ]
    assert_rows(desk("sentiment_flow"), expected)


def test_top_movers(desk):
    # The 5-day lookback truncates watchlist 1's 7-day momentum window: UP goes from 16 to 512, ZIG from 80 to 100.
    assert_rows(
        desk("top_movers"), [(1, "UP", 3100, 1), (1, "ZIG", 25, 2), (2, "OLD", 50, 1)]
    )


def test_scorecard_includes_inactive_symbols(desk):
    expected = [
        (1, "UP", day(10), 512, 1000, 100, 1000, 100, 0, 0, 3100),
        (
            1,
            "ZIG",
            day(10),
            100,
            1000,
            100,
            1000 * (1 - ZIG_VOLATILITY),
            25,
            100 * ZIG_VOLATILITY,
            ZIG_VOLATILITY,
            25,
        ),
        (2, "OLD", day(3), 60, 300, 30, 90, 50, None, None, 50),
    ]
    assert_rows(desk("watchlist_scorecard"), expected)


def test_watchlist_trends(desk):
    counts_df = desk("watchlist_trends").groupBy("watchlist_id", "symbol").count()
    assert collect_sorted_rows(counts_df) == [
        (1, None, 6),
        (1, "UP", 6),
        (1, "ZIG", 6),
        (2, None, 10),
        (2, "OLD", 3),
        (3, None, 10),
    ]


def test_default_symbols(desk):
    selected = [(1, 1, "ZIG"), (1, 2, "UP"), (1, 3, "OLD"), (2, 1, "OLD")]
    fallback = [(3, 1, "OLD", True), (3, 2, "UP", True)]
    assert (
        collect_sorted_rows(desk("default_symbols"))
        == [(*row, False) for row in selected] + fallback
    )


def test_panels_respect_selected_symbols_lookback_and_momentum(spark, desk_folder):
    store = QueryInputs(spark, desk_folder).refreshed_store()
    assert_rows(
        PANELS["daily_volume"](PanelSelection(store, ["OLD"], 1)),
        [(day(2), 200), (day(3), 300)],
    )
    assert_rows(
        PANELS["daily_volume"](PanelSelection(store, None, 1)),
        [(day(9), 1800), (day(10), 2000)],
    )
    assert_rows(
        PANELS["top_movers"](PanelSelection(store, ["OLD", "UP"], None, 2)),
        [(0, "OLD", 20, 2), (0, "UP", 300, 1)],
    )
    assert PANELS.keys() <= QUERIES.keys()
    assert all(
        panel(PanelSelection(store, ["UP"], None)).columns for panel in PANELS.values()
    )


def test_watchlist_tail_risk(run):
    # With 21 returns, the tail holds two: A's losses of 50% and 20%, halved by averaging with B's zero returns.
    bars = build_price_histories(
        {"A": [100.0, 50.0, 40.0] + [36.0] * 19, "B": [1.0] * 22}
    )
    watchlists = [(1, None, ["A", "B"], None, 7), (2, None, ["A"], 18, 7)]
    assert_rows(
        run("watchlist_tail_risk", price_bars=bars, watchlists=watchlists),
        [(1, 21, 0.1, 0.175)],
    )


def test_watchlist_stress_test(run):
    # Only day 2 has five returns, and their median is -20%. LATE did not trade that day and has no beta.
    bars = build_price_histories(
        {f"S{n}": [100.0, 100.0 - 10 * n] for n in range(5)}
        | {"LATE": [None, None, 5.0]}
    )
    watchlists = [
        (1, None, ["S4", "LATE", "S4", "NEVER"], 1, 7),
        (2, None, ["NEVER"], 1, 7),
    ]
    assert_rows(
        run("watchlist_stress_test", price_bars=bars, watchlists=watchlists),
        [(1, day(2), -0.2, 2, 1, 0.3)],
    )


def test_market_beta(run):
    def build_closes(first_return, second_return):
        return [
            (1 + first_return) ** ((n + 1) // 2) * (1 + second_return) ** (n // 2)
            for n in range(31)
        ]

    bars = build_price_histories(
        {
            "MID": build_closes(0.1, -0.1),
            "WILD": build_closes(0.21, -0.19),
            "FLAT": build_closes(0, 0),
            "NEW": [1.0],
        }
    )
    expected = [
        ("FLAT", 30, 0, 0, None),
        ("MID", 30, 1, 0, 1),
        ("WILD", 30, 2, 0.01, 1),
    ]
    assert_rows(run("market_beta", price_bars=bars), expected)


def test_period_bars(run):
    # Day 28 is a Sunday, and day 32 is February 1.
    bars = deliveries(
        ("A", 28, 5.0), ("A", 29, None), ("A", 31, 9.0), ("A", 32, 7.0), ("A", 32, 99.0)
    )
    assert collect_sorted_rows(run("period_bars", price_bars=bars)) == [
        ("A", "month", day(1), 5, 9, 5, 9, 8800, 3),
        ("A", "month", day(32), 7, 7, 7, 7, 3200, 1),
        ("A", "week", day(22), 5, 5, 5, 5, 2800, 1),
        ("A", "week", day(29), 9, 9, 7, 7, 9200, 3),
    ]


def test_symbol_gaps(run):
    bars = deliveries(
        ("A", 1, 1.0), ("A", 5, None), ("B", 3, 1.0), ("B", 6, 1.0), ("B", 7, 1.0)
    )
    assert collect_sorted_rows(run("symbol_gaps", price_bars=bars)) == [
        ("A", day(2), day(4), 3, 2),
        ("B", day(4), day(5), 2, 1),
    ]


def test_feed_lateness(run):
    # Lags are 1, 0, 7 and 2 days. Day 2 arrives out of order, after day 4, and the duplicate of day 1 is ignored.
    bars = deliveries(
        ("A", 1, 1.0, 2),
        ("A", 4, 1.0, 4),
        ("A", 2, 1.0, 9),
        ("A", 8, 1.0, 10),
        ("A", 1, 1.0, 30),
    )
    assert collect_sorted_rows(run("feed_lateness", price_bars=bars)) == [
        ("A", 4, 1, 1.5, 7, 1)
    ]


def test_audit_replay(run):
    bars = deliveries(
        ("A", 1, 1.0), ("A", 4, 1.0), ("B", 4, 1.0), ("A", 2, 1.0, 32), ("C", 40, 1.0)
    )
    expected = [
        (date(2024, 2, 1), 2, 4, 2, 1, 28),
        (date(2024, 3, 1), 3, 40, 36, 2, 21),
    ]
    assert collect_sorted_rows(run("audit_replay", price_bars=bars)) == expected


def test_audit_incidents(run):
    log = [
        ("Rule", 0, issues, at(n))
        for n, issues in [(1, 0), (2, 3), (3, 0), (3, 8), (4, 0), (5, 0), (6, 1)]
    ]
    assert collect_sorted_rows(run("audit_incidents", audit_log=log)) == [
        ("Rule", at(2), at(4), 2, 8),
        ("Rule", at(6), None, 1, 1),
    ]


def test_sentiment_as_known(run):
    def build_payload(payload_id, fetch_day, score_day, score):
        return (
            payload_id,
            at(fetch_day),
            1,
            200,
            f'{{"data": [{{"value": {score}, "timestamp": {epoch_seconds(score_day)}}}]}}',
        )

    payloads = [
        build_payload(1, 3, 2, 20),
        build_payload(2, 3, 3, 30),
        build_payload(3, 4, 4, "null"),
        build_payload(4, 9, 8, 80),
    ]
    bars = deliveries(("A", 1, 1.0), ("A", 2, 1.0), ("A", 5, 1.0))
    assert collect_sorted_rows(
        run("sentiment_as_known", price_bars=bars, sentiment_payloads=payloads)
    ) == [
        ("A", day(1), None, None, None, None),
        ("A", day(2), 2, day(3), 30, -1),
        ("A", day(5), 2, day(3), 30, 2),
    ]


def test_regime_episodes(run):
    scores = [
        (str(epoch_seconds(n)), str(score))
        for n, score in [(1, 10), (2, 5), (2, 24), (3, 25), (5, 30)]
    ]
    assert_rows(
        run(
            "regime_episodes",
            price_bars=build_price_histories(CLOSES),
            sentiment_feed=scores,
        ),
        [
            (day(1), day(2), "Extreme fear", 17, 3, 25),
            (day(3), day(3), "Risk-off", 25, 0, None),
            (day(5), day(5), "Risk-off", 30, 0, None),
        ],
    )
