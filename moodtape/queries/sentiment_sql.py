"""DuckDB SQL equivalents of the sentiment queries."""

from moodtape.queries.inputs_sql import (
    BARS,
    COMBINED,
    DAILY_SCORES,
    BARS_WITH_FEATURES,
    READINGS,
    RECENT_COMBINED,
    RECENT_SCORES,
    REGIME_EXPR,
    SCORES,
    correlation_sql,
    latest_change_sql,
)

_BAND_EXPR = f"""CASE WHEN fear_greed BETWEEN 0 AND 100
    THEN replace(replace({REGIME_EXPR}, 'Risk-off', 'Fear'), 'Risk-on', 'Greed') END"""
_DAILY_REGIMES = f"(SELECT *, {REGIME_EXPR} AS regime FROM {DAILY_SCORES})"

SENTIMENT_SERIES = f"""
    SELECT date, fear_greed, {REGIME_EXPR} AS regime, {_BAND_EXPR} AS band, date >= max(date) OVER () - 90 AS in_lookback
    FROM {SCORES}"""

KPI_SENTIMENT = f"SELECT *, value || '/100' AS caption FROM {latest_change_sql(RECENT_SCORES, 'fear_greed', 7)}"

SENTIMENT_SUMMARY = f"""
    WITH series AS {RECENT_SCORES}
    SELECT fear_greed AS latest_score, (SELECT avg(fear_greed) FROM series) AS mean_score, change_pct,
        {REGIME_EXPR} AS regime
    FROM (SELECT value AS fear_greed, change_pct FROM {latest_change_sql("series", "fear_greed", 7)})"""

SENTIMENT_REGIME = (
    f"SELECT symbol, date, fear_greed, {REGIME_EXPR} AS regime FROM {COMBINED}"
)
SENTIMENT_BAND = (
    f"SELECT payload_id, date, fear_greed, {_BAND_EXPR} AS band FROM {READINGS}"
)
JOIN_SENTIMENT = f"SELECT * FROM {BARS} LEFT JOIN {SCORES} USING (date)"

SENTIMENT_OVERLAY = f"""
    SELECT symbol, date, close, r.fear_greed, s.fear_greed AS fear_greed_sentiment
    FROM {RECENT_COMBINED} r LEFT JOIN {RECENT_SCORES} s USING (date)"""

SENTIMENT_PRICE_POINTS = f"SELECT symbol, fear_greed, close FROM ({SENTIMENT_OVERLAY})"

SENTIMENT_PRICE_CORR = f"""
    SELECT count(close + fear_greed) AS pair_count, {correlation_sql("close", "fear_greed")} AS corr
    FROM ({SENTIMENT_OVERLAY})"""

PRICE_SENTIMENT_SERIES = f"""
    SELECT symbol || ' price' AS series, date, close AS value FROM ({SENTIMENT_OVERLAY})
    UNION ALL SELECT 'Fear & Greed', date, fear_greed FROM {RECENT_SCORES}"""

SYMBOL_SENTIMENT_CORR = f"""
    SELECT symbol, count(fear_greed) AS scored_bars, {correlation_sql("close", "fear_greed")} AS close_corr,
        {correlation_sql("volume", "fear_greed")} AS volume_corr,
        {correlation_sql("volatility", "fear_greed")} AS volatility_corr
    FROM {BARS_WITH_FEATURES} LEFT JOIN {DAILY_SCORES} USING (date) GROUP BY symbol"""

ROLLING_SENTIMENT_CORR = f"""
    SELECT symbol, date, (count(close + fear_greed) OVER trailing_days)::INT AS pair_count,
        {correlation_sql("close", "fear_greed", 10, "OVER trailing_days")} AS corr
    FROM {BARS} LEFT JOIN {DAILY_SCORES} USING (date)
    WINDOW trailing_days AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 30 DAYS PRECEDING)"""

SENTIMENT_LEAD_LAG = f"""
    SELECT symbol, lag_days, count(returns + fear_greed) AS pair_count,
        {correlation_sql("returns", "fear_greed", 30)} AS corr
    FROM (SELECT *, unnest(range(-7, 8))::INT AS lag_days FROM {BARS_WITH_FEATURES}) b
    LEFT JOIN {DAILY_SCORES} s ON s.date = b.date - lag_days GROUP BY symbol, lag_days"""

SENTIMENT_AS_KNOWN = f"""
    WITH newest AS (
        SELECT fetched_at, payload_id, date AS score_date, fear_greed FROM {READINGS}
        QUALIFY row_number() OVER (PARTITION BY fetched_at ORDER BY payload_id DESC, date DESC) = 1)
    SELECT symbol, date, payload_id, score_date, fear_greed, (date - score_date)::INT AS age_days
    FROM {BARS} b ASOF LEFT JOIN newest n ON b.landed_at >= n.fetched_at"""

REGIME_PERFORMANCE = f"""
    SELECT regime, count(*) AS bar_count, avg(returns) AS mean_return, median(returns) AS median_return,
        count(*) FILTER (returns > 0) / count(*) AS up_share
    FROM {BARS_WITH_FEATURES} b JOIN {_DAILY_REGIMES} s ON s.date = b.date - 1
    WHERE returns IS NOT NULL GROUP BY regime"""

REGIME_EPISODES = f"""
    WITH marked AS (
        SELECT *, (lag(date) OVER days, lag(regime) OVER days) IS DISTINCT FROM (date - 1, regime) AS opens
        FROM {_DAILY_REGIMES} WINDOW days AS (ORDER BY date)),
    spells AS (SELECT *, max(date) FILTER (opens) OVER (ORDER BY date) AS start_date FROM marked),
    episodes AS (
        SELECT start_date, max(date) AS end_date, regime, avg(fear_greed) AS mean_score FROM spells GROUP BY ALL),
    moves AS (
        SELECT start_date, (last(close ORDER BY date) / first(close ORDER BY date) - 1) * 100 AS move
        FROM {BARS} JOIN spells USING (date) WHERE close > 0 GROUP BY start_date, symbol HAVING count(*) >= 2)
    SELECT episodes.*, count(move) AS symbol_count, median(move) AS median_return
    FROM episodes LEFT JOIN moves USING (start_date) GROUP BY ALL"""
