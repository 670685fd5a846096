"""DuckDB SQL equivalents of the streaming queries' final results."""

from moodtape.queries.inputs_sql import (
    BARS,
    COMBINED,
    NORMALIZED_BARS,
    READINGS,
    add_features_sql,
    deduplicate_bars_sql,
    normalize_bars_sql,
)

STREAM_REFRESH = f"SELECT * FROM {COMBINED}"

STREAM_APPEND_FEATURES = f"""
    WITH advancing AS (
        SELECT * FROM (SELECT DISTINCT * FROM {NORMALIZED_BARS} WHERE date IS NOT NULL)
        QUALIFY coalesce(date > max(date) OVER (
            PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
    SELECT symbol, date, seq, close, returns, volatility, volume_change FROM {add_features_sql("advancing")}"""

STREAM_VOLATILITY_ALERTS = f"""
    WITH crossings AS (
        SELECT symbol, date, volatility FROM ({STREAM_APPEND_FEATURES}) WHERE volatility IS NOT NULL
        QUALIFY (volatility > 0.1) <> lag(volatility > 0.1, 1, false) OVER (PARTITION BY symbol ORDER BY date))
    SELECT watchlist_id, symbol, date, CASE WHEN volatility > 0.1 THEN 'raised' ELSE 'cleared' END AS state, volatility
    FROM (SELECT DISTINCT watchlist_id, unnest(symbols) AS symbol FROM watchlists) JOIN crossings USING (symbol)"""

STREAM_LATEST_QUOTES = f"""
    SELECT symbol, date, seq, close, volume
    FROM (SELECT *, 0 AS feed FROM {BARS} UNION ALL SELECT *, 1 FROM {normalize_bars_sql("price_updates")} WHERE date IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, feed DESC, seq DESC) = 1"""

STREAM_DAILY_LIQUIDITY = f"""
    WITH on_time AS (SELECT * FROM {NORMALIZED_BARS} WHERE landed_at < date + INTERVAL 72 HOURS)
    SELECT date, count(*) AS symbol_count, coalesce(sum(volume), 0)::BIGINT AS total_volume
    FROM {deduplicate_bars_sql("on_time", "landed_at, seq")} GROUP BY date"""

STREAM_SENTIMENT_INDEX = f"""
    SELECT date, first(fear_greed ORDER BY payload_id) AS first_score,
        last(fear_greed ORDER BY payload_id) AS fear_greed, count(*) AS payload_count
    FROM {READINGS} GROUP BY date"""

STREAM_BAR_SENTIMENT = f"""
    WITH reports AS (
        SELECT * FROM {READINGS} QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at, payload_id) = 1)
    SELECT symbol, b.date, seq, payload_id, fear_greed
    FROM {deduplicate_bars_sql(NORMALIZED_BARS, "landed_at, seq")} b LEFT JOIN reports r
        ON r.date = b.date AND fetched_at BETWEEN landed_at - INTERVAL 48 HOURS AND landed_at + INTERVAL 48 HOURS"""

STREAM_FEED_SILENCES = """
    SELECT symbol, landed_at AS silent_from, lead(landed_at) OVER (PARTITION BY symbol ORDER BY landed_at) AS resumed_at
    FROM (SELECT DISTINCT symbol, landed_at FROM price_bars)
    QUALIFY coalesce(resumed_at, max(landed_at) OVER ()) >= landed_at + INTERVAL 72 HOURS"""

STREAM_AUDIT_ALERTS = """
    SELECT *, lag(issues_found) OVER (PARTITION BY rule_name ORDER BY timestamp) AS previous_issues,
        CASE WHEN previous_issues > 0 THEN 'ongoing' ELSE 'new' END AS state
    FROM (SELECT rule_name, timestamp, max(issues_found) AS issues_found FROM audit_log GROUP BY ALL)
    QUALIFY issues_found > 0"""

STREAM_LANDING_QUALITY = f"""
    WITH flagged AS (
        SELECT landed_at::DATE AS day, date IS NULL OR close IS NULL OR volume IS NULL AS missing,
            close < 0 OR volume < 0 AS negative, high < low AS inverted
        FROM {NORMALIZED_BARS})
    SELECT day AS date, count(*) AS row_count, count(*) FILTER (missing OR negative OR inverted) AS faulty_rows,
        count(*) FILTER (missing) AS missing_values, count(*) FILTER (negative) AS negative_values
    FROM flagged GROUP BY day"""
