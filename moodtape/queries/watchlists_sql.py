"""DuckDB SQL equivalents of the watchlist queries."""

from moodtape.queries.assets_sql import MARKET_BETA
from moodtape.queries.inputs_sql import (
    COMBINED,
    BARS_WITH_FEATURES,
    REGIME_EXPR,
    SCORES,
    TRACKED_BARS,
    compact,
    correlation_sql,
    metric_pairs_sql,
    recent,
)

_WATCHLIST_SYMBOLS = """(SELECT DISTINCT watchlist_id, lookback_days, momentum_days, unnest(symbols) AS symbol FROM watchlists)"""
_IN_LOOKBACK = "coalesce(lookback_days, 0) = 0 OR max(date) OVER (PARTITION BY watchlist_id) - date <= lookback_days"
_WATCHLIST_SCORES = f"(SELECT watchlist_id, date, fear_greed FROM watchlists, {SCORES} QUALIFY {_IN_LOOKBACK})"


def _watchlist_scope_sql(relation: str) -> str:
    return f"(SELECT * FROM {_WATCHLIST_SYMBOLS} JOIN {relation} USING (symbol) QUALIFY {_IN_LOOKBACK})"


EXECUTIVE_BRIEFING = f"""
    WITH scope AS {_watchlist_scope_sql(COMBINED)},
    series AS (
        SELECT watchlist_id, 'health' AS kpi, greatest(momentum_days // 7, 1) AS n, date, avg(market_health) AS value
        FROM scope GROUP BY ALL
        UNION ALL SELECT watchlist_id, 'volatility', 5, date, avg(volatility) * 100 FROM scope GROUP BY ALL
        UNION ALL SELECT watchlist_id, 'volume', 5, date, coalesce(sum(volume), 0) FROM scope GROUP BY ALL
        UNION ALL SELECT watchlist_id, 'sentiment', 7, date, fear_greed
        FROM {_WATCHLIST_SCORES} SEMI JOIN scope USING (watchlist_id))
    SELECT watchlist_id, kpi, value, (value / nullif(lead(value, n) OVER back, 0) - 1) * 100 AS change_pct
    FROM series WHERE value IS NOT NULL
    WINDOW back AS (PARTITION BY watchlist_id, kpi ORDER BY date DESC, value DESC)
    QUALIFY row_number() OVER back = 1"""

MARKET_DRIVERS = f"""
    SELECT watchlist_id, metric_x, metric_y, count(x + y) AS pair_count, {correlation_sql("x", "y")} AS corr
    FROM {metric_pairs_sql(_watchlist_scope_sql(COMBINED))} GROUP BY watchlist_id, metric_x, metric_y"""

SENTIMENT_FLOW = f"""
    WITH series AS {_WATCHLIST_SCORES},
    moods AS (
        SELECT watchlist_id, fear_greed AS latest_score, avg(fear_greed) OVER (PARTITION BY watchlist_id) AS mean_score,
            (fear_greed / nullif(lead(fear_greed, 7) OVER back, 0) - 1) * 100 AS change_pct, {REGIME_EXPR} AS regime
        FROM series WINDOW back AS (PARTITION BY watchlist_id ORDER BY date DESC, fear_greed DESC)
        QUALIFY row_number() OVER back = 1),
    responses AS (
        SELECT watchlist_id, {correlation_sql("r.close", "r.fear_greed")} AS price_corr
        FROM {_watchlist_scope_sql(COMBINED)} r LEFT JOIN series USING (watchlist_id, date) GROUP BY watchlist_id)
    SELECT watchlist_id, latest_score, mean_score, change_pct, regime, price_corr
    FROM watchlists LEFT JOIN moods USING (watchlist_id) LEFT JOIN responses USING (watchlist_id)"""

BRIEFING_CAPTIONS = f"""
    SELECT watchlist_id, kpi AS tile,
        CASE kpi WHEN 'volatility' THEN printf('%.2f%%', value) WHEN 'sentiment' THEN printf('%.0f/100', value)
            ELSE {compact("value")} END AS value_text,
        printf('%.1f%% ', change_pct + 0) || CASE kpi WHEN 'health' THEN 'vs prior window'
            WHEN 'volatility' THEN 'change' WHEN 'volume' THEN 'WoW' ELSE 'vs last week' END AS change_text
    FROM ({EXECUTIVE_BRIEFING})
    UNION ALL
    SELECT watchlist_id, 'sentiment_average', printf('%.1f/100', mean_score), printf('%.1f%%', change_pct + 0)
    FROM ({SENTIMENT_FLOW}) WHERE mean_score IS NOT NULL"""

WATCHLIST_SCORECARD = f"""
    WITH aged AS (
        SELECT *, row_number() OVER back AS age, first_value(date) OVER back - date <= momentum_days AS in_window
        FROM {_watchlist_scope_sql(COMBINED)} WINDOW back AS (PARTITION BY watchlist_id, symbol ORDER BY date DESC, fear_greed DESC)),
    figures AS (
        SELECT watchlist_id, symbol, avg(volatility) FILTER (age <= 7) AS avg_volatility,
            last(close ORDER BY age) FILTER (in_window) AS start_close
        FROM aged GROUP BY watchlist_id, symbol)
    SELECT watchlist_id, symbol, date, close, volume, fear_greed, market_health, returns * 100 AS returns_pct,
        volatility * 100 AS volatility_pct, avg_volatility, (close / nullif(start_close, 0) - 1) * 100 AS window_return
    FROM aged JOIN figures USING (watchlist_id, symbol) WHERE age = 1"""

WATCHLIST_TRENDS = f"""
    SELECT watchlist_id, 'asset' AS kind, symbol, date, close, volume, volatility, market_health, fear_greed
    FROM {_watchlist_scope_sql(COMBINED)}
    UNION ALL BY NAME SELECT *, 'sentiment' AS kind FROM {_WATCHLIST_SCORES}"""

WATCHLIST_STRESS_TEST = f"""
    WITH bars AS MATERIALIZED {BARS_WITH_FEATURES},
    scenarios AS (
        SELECT date, median(returns) AS market_return FROM bars GROUP BY date HAVING count(returns) >= 5
        ORDER BY market_return, date LIMIT 10),
    held AS (SELECT watchlist_id, symbol FROM {_WATCHLIST_SYMBOLS} SEMI JOIN bars USING (symbol))
    SELECT watchlist_id, date, market_return, count(*) AS symbol_count, count(*) - count(returns) AS estimated_count,
        -avg(coalesce(returns, coalesce(beta, 1) * market_return)) AS loss
    FROM (FROM held, scenarios) LEFT JOIN bars USING (symbol, date) LEFT JOIN ({MARKET_BETA}) USING (symbol)
    GROUP BY watchlist_id, date, market_return"""

SCOPE_COUNTS = f"""
    SELECT watchlist_id, coalesce(len(list_distinct(any_value(symbols))), 0) AS symbol_count,
        count(date) AS row_count, min(date) AS first_date, max(date) AS last_date
    FROM watchlists LEFT JOIN {_watchlist_scope_sql(COMBINED)} USING (watchlist_id) GROUP BY watchlist_id"""

DEFAULT_SYMBOLS = f"""
    WITH available AS (SELECT DISTINCT symbol FROM {TRACKED_BARS}),
    wishes AS (SELECT watchlist_id, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS wish FROM watchlists),
    chosen AS (
        SELECT watchlist_id, (row_number() OVER (PARTITION BY watchlist_id ORDER BY min(wish)))::INT AS position, symbol
        FROM wishes JOIN available USING (symbol) GROUP BY watchlist_id, symbol QUALIFY position <= 3),
    first_two AS (SELECT (row_number() OVER (ORDER BY symbol))::INT AS n, symbol FROM available QUALIFY n <= 2)
    SELECT *, false AS fallback FROM chosen
    UNION ALL
    SELECT watchlist_id, n, symbol, true FROM first_two, watchlists ANTI JOIN chosen USING (watchlist_id)"""

WATCHLIST_TRAJECTORY = f"""
    SELECT watchlist_id, date, avg(market_health) AS mean_health, coalesce(sum(volume), 0)::BIGINT AS total_volume
    FROM {_watchlist_scope_sql(COMBINED)} GROUP BY watchlist_id, date"""

TOP_MOVERS = f"""
    WITH inside AS (
        SELECT * FROM {_watchlist_scope_sql(TRACKED_BARS)}
        QUALIFY max(date) OVER (PARTITION BY watchlist_id, symbol) - date <= momentum_days),
    moves AS (
        SELECT watchlist_id, symbol,
            (last(close ORDER BY date) / nullif(first(close ORDER BY date), 0) - 1) * 100 AS window_return
        FROM inside GROUP BY watchlist_id, symbol)
    SELECT *, (row_number() OVER (PARTITION BY watchlist_id ORDER BY window_return DESC, symbol))::INT AS position
    FROM moves WHERE window_return IS NOT NULL"""

WATCHLIST_TAIL_RISK = f"""
    WITH daily AS (
        SELECT watchlist_id, avg(returns) AS gain FROM {_watchlist_scope_sql(BARS_WITH_FEATURES)}
        GROUP BY watchlist_id, date HAVING gain IS NOT NULL),
    tails AS (
        SELECT watchlist_id, count(*) AS day_count, list(gain ORDER BY gain)[:(count(*) + 19) // 20] AS worst
        FROM daily GROUP BY watchlist_id)
    SELECT watchlist_id, day_count, -worst[-1] AS value_at_risk, -list_avg(worst) AS expected_shortfall
    FROM tails WHERE day_count >= 20"""

WATCHLIST_PAIR_CORRELATION = f"""
    WITH listed AS {_WATCHLIST_SYMBOLS},
    moves AS MATERIALIZED (
        SELECT * FROM {recent(BARS_WITH_FEATURES)} SEMI JOIN listed USING (symbol) WHERE returns IS NOT NULL),
    pairs AS (
        SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS watchlist_count
        FROM listed a JOIN listed b USING (watchlist_id) WHERE a.symbol < b.symbol GROUP BY ALL),
    one_side AS MATERIALIZED (SELECT pairs.*, date, returns FROM pairs JOIN moves ON symbol = symbol_a)
    SELECT symbol_a, symbol_b, watchlist_count, count(*) AS day_count, {correlation_sql("a.returns", "b.returns")} AS corr
    FROM one_side a JOIN moves b ON b.symbol = symbol_b AND a.date = b.date
    GROUP BY symbol_a, symbol_b, watchlist_count HAVING day_count >= 30"""

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE strong AS MATERIALIZED (SELECT * FROM ({WATCHLIST_PAIR_CORRELATION}) WHERE corr >= 0.7),
    links AS (SELECT symbol_a AS a, symbol_b AS b FROM strong UNION ALL SELECT symbol_b, symbol_a FROM strong),
    reach AS (
        SELECT DISTINCT symbol, symbol AS other FROM {recent(BARS_WITH_FEATURES)}
        UNION SELECT symbol, b FROM reach JOIN links ON a = other)
    SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol"""
