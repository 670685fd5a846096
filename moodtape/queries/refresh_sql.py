"""DuckDB SQL equivalents of the refresh queries."""

from moodtape.queries.inputs_sql import (
    BARS,
    COMBINED,
    DAILY_SCORES,
    DOWNLOADED_BARS,
    MARKET_HEALTH_EXPR,
    LATEST_SCORE_HISTORY,
    PRICES,
    READINGS,
    RESOLVED_REQUESTS,
    SCORES,
    TRACKED_BARS,
    deduplicate_bars_sql,
    derive_prices_sql,
    combine_metrics_sql,
    normalize_bars_sql,
)
from moodtape.queries.quality_sql import RUN_AUDIT

FULL_REFRESH = f"SELECT * FROM {COMBINED}"

REFRESH_FROM_RESPONSES = f"""
    WITH accepted AS (SELECT * FROM {DOWNLOADED_BARS} SEMI JOIN {RESOLVED_REQUESTS} USING (download_id)),
    history AS {LATEST_SCORE_HISTORY}
    SELECT * FROM {combine_metrics_sql(derive_prices_sql(deduplicate_bars_sql("accepted", "download_id, line_no")), "history")}
    WHERE EXISTS (FROM history)"""

REFRESH_FROM_FILES = f"""
    WITH history AS {LATEST_SCORE_HISTORY} SELECT * FROM {combine_metrics_sql(PRICES, "history")} WHERE EXISTS (FROM history)"""

NIGHTLY_RUN = f"SELECT * FROM audit_log UNION ALL BY NAME ({RUN_AUDIT})"

INCREMENTAL_REFRESH = f"""
    WITH marks AS (SELECT symbol, max(date) AS mark FROM {TRACKED_BARS} GROUP BY symbol),
    extended AS (
        SELECT * FROM {TRACKED_BARS}
        UNION ALL
        SELECT u.* FROM {deduplicate_bars_sql(normalize_bars_sql("price_updates"))} u LEFT JOIN marks USING (symbol)
        WHERE mark IS NULL OR date > mark)
    SELECT * FROM {combine_metrics_sql(derive_prices_sql("extended"), SCORES)} LEFT JOIN marks USING (symbol)
    WHERE mark IS NULL OR date > mark"""

UPSERT_PRICE_CORRECTIONS = f"""
    WITH stored AS {BARS}, corrections AS {deduplicate_bars_sql(normalize_bars_sql("price_updates"), "seq DESC")},
    merged AS (FROM corrections UNION ALL FROM stored ANTI JOIN corrections USING (symbol, date))
    SELECT m.*, CASE WHEN s.seq IS NULL THEN 'inserted'
        WHEN (m.open, m.high, m.low, m.close, m.volume) IS DISTINCT FROM (s.open, s.high, s.low, s.close, s.volume)
        THEN 'updated' ELSE 'kept' END AS action
    FROM {combine_metrics_sql(derive_prices_sql("merged"), SCORES)} m LEFT JOIN stored s USING (symbol, date)"""

RESTATE_SENTIMENT = f"""
    WITH stored AS (
        SELECT symbol, date, volume, volatility, count(*) AS rows_replaced, max(fear_greed) AS old_score
        FROM {COMBINED} GROUP BY ALL),
    newest AS (SELECT date, max(fear_greed) AS fear_greed FROM {LATEST_SCORE_HISTORY} GROUP BY date)
    SELECT symbol, date, rows_replaced, old_score, fear_greed, {MARKET_HEALTH_EXPR} AS market_health
    FROM stored JOIN newest USING (date) WHERE rows_replaced > 1 OR old_score IS DISTINCT FROM fear_greed"""

MERGE_SENTIMENT_PAYLOADS = f"""
    WITH latest AS (SELECT * FROM {READINGS} QUALIFY payload_id = max(payload_id) OVER (PARTITION BY date))
    SELECT date, coalesce(l.fear_greed, s.fear_greed) AS fear_greed, s.fear_greed AS stored_score, payload_id,
        CASE WHEN s.fear_greed IS NULL THEN 'inserted' WHEN l.fear_greed <> s.fear_greed THEN 'updated'
            ELSE 'kept' END AS action
    FROM {DAILY_SCORES} s FULL JOIN latest l USING (date)"""

CHRONOLOGICAL_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY date, symbol, fear_greed) AS position,
        date, symbol, close, volume, fear_greed, market_health
    FROM {COMBINED}"""

MONTHLY_OVERVIEW = f"""
    WITH facts AS (
        SELECT date, symbol FROM {PRICES}
        UNION ALL BY NAME SELECT date, fear_greed FROM {SCORES}
        UNION ALL BY NAME SELECT date, market_health FROM {COMBINED}
        UNION ALL BY NAME SELECT timestamp::DATE AS date, issues_found FROM audit_log)
    SELECT date_trunc('month', date)::DATE AS month, count(symbol) AS bar_count,
        count(DISTINCT symbol) AS symbol_count, avg(fear_greed) AS mean_score, avg(market_health) AS mean_health,
        coalesce(sum(issues_found), 0)::BIGINT AS issues
    FROM facts GROUP BY 1"""

UNSCORED_DAYS = f"SELECT date, count(*) AS bar_count FROM {PRICES} ANTI JOIN {SCORES} USING (date) GROUP BY date"

FIRST_PUBLICATION_RECEIPT = f"""
    SELECT *, rows_written AS rows_stored FROM (
        SELECT 'price_data' AS table_name, 'replaced' AS action, count(*) AS rows_written FROM {PRICES}
        UNION ALL SELECT 'sentiment_index', 'replaced', count(*) FROM {SCORES}
        UNION ALL SELECT 'combined_metrics', 'replaced', count(*) FROM {COMBINED}
        UNION ALL SELECT 'audit_log', 'appended', count(*) FROM audit_log)"""

PRICE_TABLE = f"SELECT * FROM {PRICES}"
NEWEST_SCORES = f"SELECT * FROM {LATEST_SCORE_HISTORY}"
EARLIER_AUDITS = "SELECT * FROM audit_log"
