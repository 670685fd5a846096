"""DuckDB SQL for the inputs that many queries share. Each constant is a parenthesised subquery."""

from moodtape.queries.inputs import AUDIT_TIME

AUDIT_TIMESTAMP = f"TIMESTAMP '{AUDIT_TIME}'"
AUDIT_DATE = f"DATE '{AUDIT_TIME.date()}'"

REGIME_EXPR = """CASE WHEN fear_greed < 25 THEN 'Extreme fear' WHEN fear_greed <= 45 THEN 'Risk-off'
    WHEN fear_greed <= 54 THEN 'Neutral' WHEN fear_greed <= 75 THEN 'Risk-on'
    WHEN fear_greed > 75 THEN 'Extreme greed' END"""
MARKET_HEALTH_EXPR = "coalesce(volume, 0) * (1 - coalesce(volatility, 0)) * (coalesce(fear_greed, 50) / 100)"


def normalize_bars_sql(relation: str) -> str:
    """Build SQL that casts the date column to DATE and replaces non-finite prices with null."""
    price_exprs = ", ".join(
        f"CASE WHEN isfinite({p}) THEN {p} END AS {p}"
        for p in ("open", "high", "low", "close")
    )
    return f"(SELECT seq, symbol, date::DATE AS date, {price_exprs}, volume, landed_at FROM {relation})"


def deduplicate_bars_sql(relation: str, order_by: str = "seq") -> str:
    """Build SQL that drops null dates and keeps the first row per symbol and date."""
    return f"""(SELECT * FROM {relation} WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY {order_by}) = 1)"""


def tracked(relation: str) -> str:
    """Build SQL that filters to tracked symbols on or after the history start date."""
    return f"(SELECT * FROM {relation} WHERE date >= DATE '2020-01-01' AND symbol IN (SELECT symbol FROM tracked_symbols))"


def add_features_sql(bars: str) -> str:
    """Build SQL that adds returns, volatility and volume change, computed from forward-filled values."""
    return f"""(
    WITH filled AS (
        SELECT *, last_value(close IGNORE NULLS) OVER days AS c, last_value(volume IGNORE NULLS) OVER days AS v
        FROM {bars} WINDOW days AS (PARTITION BY symbol ORDER BY date)),
    changed AS (
        SELECT * EXCLUDE (c, v), c / nullif(lag(c) OVER days, 0) - 1 AS returns,
            v / nullif(lag(v) OVER days, 0) - 1 AS volume_change
        FROM filled WINDOW days AS (PARTITION BY symbol ORDER BY date))
    SELECT * EXCLUDE (volume_change),
        CASE WHEN count(returns) OVER week = 7 THEN stddev_samp(returns) OVER week END AS volatility, volume_change
    FROM changed WINDOW week AS (PARTITION BY symbol ORDER BY date ROWS 6 PRECEDING))"""


def derive_prices_sql(bars: str) -> str:
    """Build SQL for the price table that a refresh derives from bars."""
    return add_features_sql(
        f"(SELECT symbol, date, open, high, low, close, volume FROM {tracked(bars)})"
    )


def combine_metrics_sql(prices: str, scores: str) -> str:
    """Build SQL that left joins prices to sentiment scores on date and adds market health."""
    return f"(SELECT p.*, fear_greed, {MARKET_HEALTH_EXPR} AS market_health FROM {prices} p LEFT JOIN {scores} USING (date))"


def recent(relation: str) -> str:
    """Build SQL that filters to the default lookback window."""
    return f"(SELECT * FROM {relation} QUALIFY date >= max(date) OVER () - 90)"


def correlation_sql(x: str, y: str, min_pairs: int = 2, over: str = "") -> str:
    """Build an aggregate or window expression for the Pearson correlation, null where it is undefined."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL) {over}"
    return f"""CASE WHEN count(*) {pair_filter} >= {min_pairs} AND min({x}) {pair_filter} < max({x}) {pair_filter}
        AND min({y}) {pair_filter} < max({y}) {pair_filter} THEN corr({x}, {y}) {over} END"""


def compact(value: str) -> str:
    """Build an expression that formats a dollar amount with a K, M, B or T suffix."""
    unit_cases = " ".join(
        f"WHEN abs({value}) >= 1e{power} THEN printf('$%.1f{suffix}', {value} / 1e{power})"
        for power, suffix in ((12, "T"), (9, "B"), (6, "M"), (3, "K"))
    )
    return f"CASE WHEN {value} IS NULL THEN '—' {unit_cases} ELSE printf('$%.0f', {value}::DOUBLE + 0) END"


def latest_change_sql(series: str, value: str, periods: int, by: str = "") -> str:
    """Build SQL for the latest non-null value and its percent change, with one row per series or group."""
    partition_key = by or "true"
    groups_sql = (
        f"SELECT DISTINCT {by} AS grp FROM {series}" if by else "SELECT true AS grp"
    )
    return f"""(
    WITH latest AS (
        SELECT {partition_key} AS grp, {value} AS value, date, lead(date, {periods}) OVER back AS base_date,
            ({value} / nullif(lead({value}, {periods}) OVER back, 0) - 1) * 100 AS change_pct
        FROM {series} WHERE {value} IS NOT NULL
        WINDOW back AS (PARTITION BY {partition_key} ORDER BY date DESC, {value} DESC) QUALIFY row_number() OVER back = 1)
    SELECT {f"grp AS {by}," if by else ""} value, change_pct, date, base_date
    FROM ({groups_sql}) LEFT JOIN latest USING (grp))"""


def metric_pairs_sql(relation: str) -> str:
    """Build SQL that explodes each row into one row per ordered pair of metrics, with the values as x and y."""
    metrics = [
        "close",
        "volume",
        "volatility",
        "returns",
        "volume_change",
        "fear_greed",
        "market_health",
    ]
    values = f"[{', '.join(f'{metric}::DOUBLE' for metric in metrics)}]"
    return f"""(SELECT *, unnest({metrics}) AS metric_y, unnest({values}) AS y
        FROM (SELECT *, unnest({metrics}) AS metric_x, unnest({values}) AS x FROM {relation}))"""


NORMALIZED_BARS = normalize_bars_sql("price_bars")
BARS = deduplicate_bars_sql(NORMALIZED_BARS)
BARS_WITH_FEATURES = add_features_sql(BARS)
TRACKED_BARS = tracked(BARS)
PRICES = derive_prices_sql(BARS)

SCORES = """(
    SELECT DATE '1970-01-01' + (timestamp::BIGINT // 86400)::INT AS date, value::INT AS fear_greed FROM sentiment_feed
    WHERE regexp_full_match(timestamp, '[0-9]{1,10}') AND regexp_full_match(value, '-?[0-9]{1,9}'))"""
DAILY_SCORES = (
    f"(SELECT date, max(fear_greed) AS fear_greed FROM {SCORES} GROUP BY date)"
)

COMBINED = combine_metrics_sql(PRICES, SCORES)
RECENT_COMBINED = recent(COMBINED)
RECENT_SCORES = recent(SCORES)

PAYLOAD_RECORDS = """(
    WITH answers AS (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS records
        FROM sentiment_payloads WHERE status = 200),
    records AS (
        SELECT payload_id, fetched_at, record_limit, generate_subscripts(records, 1)::INT AS position,
            unnest(records) ->> 'timestamp' AS seconds, unnest(records) ->> 'value' AS score
        FROM answers),
    valid AS MATERIALIZED (
        SELECT * FROM records
        QUALIFY bool_and(coalesce(regexp_full_match(seconds, '[0-9]{1,10}')
            AND regexp_full_match(score, '-?[0-9]{1,9}'), false)) OVER (PARTITION BY payload_id))
    SELECT payload_id, fetched_at, record_limit, position,
        DATE '1970-01-01' + (seconds::BIGINT // 86400)::INT AS date, score::INT AS fear_greed
    FROM valid)"""
READINGS = f"""(SELECT * FROM {PAYLOAD_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY payload_id, date ORDER BY position) = 1)"""
LATEST_SCORE_HISTORY = f"""(SELECT date, fear_greed FROM {PAYLOAD_RECORDS} WHERE record_limit = 0
    QUALIFY payload_id = max(payload_id) OVER ())"""

_DOWNLOADED_PRICES = ", ".join(
    rf"""CASE WHEN regexp_full_match({field}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({field} AS DOUBLE)) THEN TRY_CAST({field} AS DOUBLE) END AS {label.lower()}"""
    for label in ("Open", "High", "Low", "Close")
    for field in [f"fields[list_position(labels, '{label}')]"]
)
DOWNLOADED_BARS = rf"""(
    WITH answers AS (
        SELECT download_id, symbol, regexp_split_to_array(body, '\r?\n') AS lines
        FROM price_downloads WHERE error IS NULL),
    split AS (
        SELECT download_id, symbol, string_split(lines[1], ',') AS labels,
            generate_subscripts(lines, 1)::INT AS line_no, string_split(unnest(lines), ',') AS fields
        FROM answers)
    SELECT download_id, line_no, symbol, TRY_CAST(fields[1][:10] AS DATE) AS date, {_DOWNLOADED_PRICES},
        CASE WHEN regexp_full_match(fields[list_position(labels, 'Volume')], '-?[0-9]{{1,18}}')
            THEN fields[list_position(labels, 'Volume')]::BIGINT END AS volume
    FROM split
    WHERE line_no > 1 AND len(fields) = len(labels) AND date >= DATE '0001-01-01'
        AND regexp_matches(fields[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( |$)'))"""
RESOLVED_REQUESTS = """(
    SELECT run_id, symbol, min(download_id) FILTER (error IS NULL) AS download_id,
        coalesce(min(attempt) FILTER (error IS NULL), max(attempt))::INT AS attempts
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, symbol ORDER BY download_id) AS attempt
        FROM price_downloads)
    WHERE attempt <= 3 GROUP BY run_id, symbol)"""
