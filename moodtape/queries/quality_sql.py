"""DuckDB reference SQL for the data quality queries."""

from moodtape.queries.inputs_sql import (
    AUDIT_DATE,
    AUDIT_TIMESTAMP,
    BARS,
    COMBINED,
    NORMALIZED_BARS,
    PRICES,
    SCORES,
    TRACKED_BARS,
)


def _audit_rule_sql(
    rule_name: str, record_count: str, issues_found: str, relation: str
) -> str:
    return f"""
    SELECT '{rule_name}' AS rule_name, coalesce({record_count}, 0)::BIGINT AS record_count,
        coalesce({issues_found}, 0)::BIGINT AS issues_found
    FROM {relation}"""


def _null_profile_sql(table_name: str, relation: str, columns: str) -> str:
    column_names = columns.split()
    return f"""
    SELECT '{table_name}' AS table_name, unnest({column_names}) AS column_name, count(*) AS row_count,
        unnest([{", ".join(f"count(*) - count({column})" for column in column_names)}]) AS null_count
    FROM {relation}"""


DUPLICATE_RECORDS = f"""
    SELECT symbol, date, count(*) AS row_count, min(fear_greed) AS min_score, max(fear_greed) AS max_score
    FROM {COMBINED} GROUP BY symbol, date HAVING row_count > 1"""

VOLATILITY_OUTLIERS = f"""
    WITH limits AS (
        SELECT symbol, date, volatility, avg(volatility) OVER () AS mean, var_pop(volatility) OVER () AS variance
        FROM {COMBINED})
    SELECT * FROM (
        SELECT unnest(['variance', 'stddev']) AS spread, symbol, date, volatility,
            mean + 3 * unnest([variance, sqrt(variance)]) AS threshold
        FROM limits)
    WHERE volatility > threshold"""

RANGE_VIOLATIONS = f"""
    SELECT 'close' AS field, symbol, date, close AS value FROM {TRACKED_BARS} WHERE close < 0
    UNION ALL SELECT 'volume', symbol, date, volume FROM {TRACKED_BARS} WHERE volume < 0
    UNION ALL SELECT 'fear_greed', NULL, date, fear_greed FROM {SCORES} WHERE fear_greed NOT BETWEEN 0 AND 100"""

ROWS_PER_SYMBOL = (
    f"SELECT symbol, count(*) AS row_count FROM {COMBINED} GROUP BY symbol"
)

_DATE_SPAN_DAYS = "max(date) - min(date) + 1"
_AGE_DAYS = f"{AUDIT_DATE} - max(date)"
_OUT_OF_RANGE = f"""(SELECT date FROM {SCORES} WHERE fear_greed NOT BETWEEN 0 AND 100
    UNION ALL SELECT date FROM {COMBINED} WHERE volatility < 0)"""

AUDIT_MISSING_DATES = _audit_rule_sql(
    "Missing Dates",
    _DATE_SPAN_DAYS,
    f"{_DATE_SPAN_DAYS} - count(DISTINCT date)",
    COMBINED,
)
AUDIT_DUPLICATES = _audit_rule_sql(
    "Duplicate Records", "count(*)", "count(*)", f"({DUPLICATE_RECORDS})"
)
AUDIT_NEGATIVE_VALUES = _audit_rule_sql(
    "Negative Values",
    "count(*)",
    "count(*)",
    f"{PRICES} WHERE least(close, volume) < 0",
)
AUDIT_VOLATILITY_OUTLIERS = _audit_rule_sql(
    "Volatility Outliers",
    "count(*)",
    "count(*)",
    f"({VOLATILITY_OUTLIERS}) WHERE spread = 'variance'",
)
AUDIT_CONSISTENCY = _audit_rule_sql(
    "Data Consistency",
    "count(*)",
    "max(row_count) - min(row_count)",
    f"({ROWS_PER_SYMBOL})",
)
AUDIT_FRESHNESS = _audit_rule_sql(
    "Data Freshness",
    _AGE_DAYS,
    f"CASE WHEN {_AGE_DAYS} <= 2 THEN 0 ELSE 1 END",
    COMBINED,
)
AUDIT_VALUE_RANGES = _audit_rule_sql(
    "Value Range Validation", "2", "count(*)", _OUT_OF_RANGE
)

RUN_AUDIT = f"""
    SELECT *, {AUDIT_TIMESTAMP} AS timestamp FROM (
        {AUDIT_MISSING_DATES} UNION ALL {AUDIT_DUPLICATES} UNION ALL {AUDIT_NEGATIVE_VALUES}
        UNION ALL {AUDIT_VOLATILITY_OUTLIERS} UNION ALL {AUDIT_CONSISTENCY} UNION ALL {AUDIT_FRESHNESS}
        UNION ALL {AUDIT_VALUE_RANGES})"""

AUDIT_TOTAL = f"SELECT sum(issues_found)::BIGINT AS total_issues FROM ({RUN_AUDIT})"

MISSING_DATES = f"""
    WITH seen AS (SELECT 'prices' AS source, date FROM {TRACKED_BARS} UNION SELECT 'sentiment', date FROM {SCORES})
    SELECT source, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM seen GROUP BY source
    EXCEPT SELECT * FROM seen"""

MISSING_SYMBOLS = f"""
    SELECT symbol, count(*) AS entries,
        CASE WHEN symbol IN (SELECT symbol FROM price_bars) THEN 'no_usable_date' ELSE 'no_rows' END AS reason
    FROM tracked_symbols ANTI JOIN {TRACKED_BARS} USING (symbol) GROUP BY symbol"""

SYMBOL_GAPS = f"""
    WITH held AS {BARS},
    steps AS (
        SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) + 1 AS gap_start, date - 1 AS gap_end
        FROM held),
    days AS (SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS day FROM steps)
    SELECT symbol, gap_start, gap_end, count(*)::INT AS gap_days,
        (count(*) FILTER (day NOT IN (SELECT date FROM held)))::INT AS outage_days
    FROM days GROUP BY symbol, gap_start, gap_end"""

SYMBOL_COVERAGE = f"""
    SELECT symbol, row_number() OVER (ORDER BY symbol) AS position, count(*) AS row_count,
        count(DISTINCT date) AS day_count, min(date) AS first_date, max(date) AS last_date,
        max(count(*)) OVER () - count(*) AS shortfall
    FROM {COMBINED} GROUP BY symbol"""

LAST_UPDATE_DATE = (
    f"SELECT symbol, max(date) AS last_date FROM {TRACKED_BARS} GROUP BY symbol"
)

SYMBOL_FRESHNESS = f"""
    SELECT DISTINCT symbol, last_date, ({AUDIT_DATE} - last_date)::INT AS age_days, coalesce(age_days > 2, true) AS stale
    FROM tracked_symbols LEFT JOIN ({LAST_UPDATE_DATE}) USING (symbol)"""

FEED_LATENESS = f"""
    WITH lags AS (
        SELECT symbol, (landed_at::DATE - date)::INT AS lag,
            min(seq) OVER (PARTITION BY symbol ORDER BY date DESC) < seq AS overtaken
        FROM {BARS})
    SELECT symbol, count(*) AS bar_count, count(*) FILTER (lag > 2) AS late_bars, median(lag::DOUBLE) AS median_lag,
        max(lag) AS max_lag, count(*) FILTER (overtaken) AS out_of_order
    FROM lags GROUP BY symbol"""

AUDIT_REPLAY = f"""
    WITH dated AS (SELECT * FROM {NORMALIZED_BARS} WHERE date IS NOT NULL),
    cutoffs AS (SELECT DISTINCT last_day(landed_at) + 1 AS cutoff FROM dated),
    known AS (SELECT DISTINCT cutoff, symbol, date FROM cutoffs JOIN dated ON landed_at < cutoff),
    counted AS (SELECT *, count(*) OVER (PARTITION BY cutoff, symbol) AS bars FROM known)
    SELECT cutoff, count(DISTINCT symbol) AS symbol_count, ({_DATE_SPAN_DAYS})::INT AS span_days,
        ({_DATE_SPAN_DAYS} - count(DISTINCT date))::INT AS missing_days, max(bars) - min(bars) AS count_spread,
        (cutoff - max(date))::INT AS age_days
    FROM counted GROUP BY cutoff"""

_PRICE_COLUMNS = (
    "symbol date open high low close volume returns volatility volume_change"
)
NULL_PROFILE = f"""
    {_null_profile_sql("price_data", PRICES, _PRICE_COLUMNS)}
    UNION ALL {_null_profile_sql("sentiment_index", SCORES, "date fear_greed")}
    UNION ALL {_null_profile_sql("combined_metrics", COMBINED, _PRICE_COLUMNS + " fear_greed market_health")}"""

NEGATIVE_COUNTS = f"""
    SELECT count(*) FILTER (close < 0) AS negative_closes, count(*) FILTER (volume < 0) AS negative_volumes
    FROM {TRACKED_BARS}"""

LIST_SYMBOLS = f"SELECT DISTINCT symbol FROM {TRACKED_BARS} ORDER BY symbol"
OBSERVED_DATES = f"SELECT DISTINCT date FROM {TRACKED_BARS}"

AUDIT_TRAIL = """
    WITH trail AS (
        SELECT (row_number() OVER (ORDER BY timestamp DESC, rule_name, issues_found DESC, record_count DESC))::INT
            AS position, *
        FROM audit_log QUALIFY position <= 20)
    SELECT *, (sum(issues_found) OVER ())::BIGINT AS outstanding_issues FROM trail"""

RECENT_AUDITS = f"SELECT * EXCLUDE (position, outstanding_issues) FROM ({AUDIT_TRAIL})"
OUTSTANDING_ISSUES = f"SELECT coalesce(sum(issues_found), 0)::BIGINT AS outstanding_issues FROM ({AUDIT_TRAIL})"
AUDIT_ALERTS = "SELECT * FROM audit_log WHERE issues_found > 0"

AUDIT_RUN_TOTALS = """
    SELECT timestamp, count(*) AS check_count, count(*) FILTER (issues_found > 0) AS failed_checks,
        sum(issues_found)::BIGINT AS total_issues, total_issues <= 0 AS clean
    FROM audit_log GROUP BY timestamp"""

AUDIT_INCIDENTS = """
    WITH checks AS (SELECT rule_name, timestamp, max(issues_found) AS issues FROM audit_log GROUP BY ALL),
    cleared AS (
        SELECT *,
            min(timestamp) FILTER (issues <= 0) OVER (PARTITION BY rule_name ORDER BY timestamp DESC) AS cleared_at
        FROM checks)
    SELECT rule_name, min(timestamp) AS opened_at, cleared_at, count(*) AS check_count, max(issues) AS peak_issues
    FROM cleared WHERE issues > 0 GROUP BY rule_name, cleared_at"""
