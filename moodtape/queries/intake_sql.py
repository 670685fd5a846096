"""DuckDB reference SQL for the ingestion queries."""

from moodtape.queries.inputs_sql import (
    BARS,
    NORMALIZED_BARS,
    DOWNLOADED_BARS,
    PAYLOAD_RECORDS,
    RESOLVED_REQUESTS,
    SCORES,
    TRACKED_BARS,
    deduplicate_bars_sql,
    tracked,
    normalize_bars_sql,
)

FETCH_PRICES = f"""
    WITH counts AS (SELECT download_id, count(*) AS bars FROM {DOWNLOADED_BARS} GROUP BY download_id)
    SELECT run_id, symbol,
        CASE WHEN download_id IS NULL THEN 'failed' WHEN bars IS NULL THEN 'empty' ELSE 'loaded' END AS outcome,
        attempts, [0, 1, 3][attempts] AS wait_seconds, download_id, coalesce(bars, 0) AS bar_count
    FROM {RESOLVED_REQUESTS} LEFT JOIN counts USING (download_id)"""

PARSE_PRICE_DOWNLOADS = f"SELECT * FROM {DOWNLOADED_BARS}"
READ_PRICES = f"SELECT * EXCLUDE (landed_at) FROM {tracked(NORMALIZED_BARS)}"
READ_SENTIMENT = f"SELECT payload_id, position, date, fear_greed FROM {PAYLOAD_RECORDS}"
NORMALIZE_SENTIMENT = f"SELECT * FROM {SCORES}"

VALIDATE_BARS = f"""
    SELECT seq, symbol, date, concat_ws(',',
        CASE WHEN date IS NULL THEN 'no_date' END, CASE WHEN close IS NULL THEN 'no_close' END,
        CASE WHEN volume IS NULL THEN 'no_volume' END, CASE WHEN close < 0 THEN 'negative_close' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END, CASE WHEN high < low THEN 'high_below_low' END) AS reasons
    FROM {NORMALIZED_BARS} WHERE reasons <> ''"""

DEDUP_PRICES = f"""
    WITH counts AS (
        SELECT symbol, date, count(*) AS deliveries, count(DISTINCT (open, high, low, close, volume)) AS versions
        FROM {NORMALIZED_BARS} GROUP BY symbol, date)
    SELECT symbol, date, seq, open, high, low, close, volume, deliveries, versions
    FROM {BARS} JOIN counts USING (symbol, date)"""

RECONCILE_DOWNLOADS = f"""
    SELECT symbol, date, CASE WHEN b.seq IS NULL THEN 'missing' ELSE 'differs' END AS status,
        s.close AS source_close, s.volume AS source_volume, b.close AS stored_close, b.volume AS stored_volume
    FROM {deduplicate_bars_sql(DOWNLOADED_BARS, "download_id DESC, line_no")} s LEFT JOIN {BARS} b USING (symbol, date)
    WHERE b.seq IS NULL OR (s.close IS NOT NULL AND s.close IS DISTINCT FROM b.close)
        OR (s.volume IS NOT NULL AND s.volume IS DISTINCT FROM b.volume)"""

NORMALIZE_PRICES = f"SELECT * FROM {NORMALIZED_BARS}"
UNION_PRICES = f"SELECT * FROM {NORMALIZED_BARS} UNION ALL SELECT * FROM {normalize_bars_sql('price_updates')}"
FILTER_SYMBOLS = f"SELECT * FROM {BARS} SEMI JOIN tracked_symbols USING (symbol)"
LOADABLE_BARS = f"SELECT * FROM {TRACKED_BARS}"
DROP_MISSING = (
    f"SELECT * FROM {BARS} WHERE open + high + low + close + volume IS NOT NULL"
)
