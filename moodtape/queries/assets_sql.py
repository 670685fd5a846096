"""DuckDB SQL equivalents of the asset queries."""

from moodtape.queries.inputs_sql import (
    BARS,
    COMBINED,
    BARS_WITH_FEATURES,
    RECENT_COMBINED,
    compact,
    correlation_sql,
    latest_change_sql,
)

_RECENCY_RANK = (
    "row_number() OVER (PARTITION BY symbol ORDER BY date DESC, fear_greed DESC)"
)

WINDOW_RETURN = f"""
    WITH windows AS (
        SELECT *, max(date) OVER (PARTITION BY symbol) AS end_date, unnest([7, 30, 90]) AS days FROM {BARS})
    SELECT symbol, days, min(date) AS start_date, end_date,
        (last(close ORDER BY date) / nullif(first(close ORDER BY date), 0) - 1) * 100 AS window_return
    FROM windows WHERE date >= end_date - days GROUP BY symbol, days, end_date"""

MOMENTUM_HISTORY = f"""
    SELECT b.symbol, b.date, s.date AS start_date, (b.close / nullif(s.close, 0) - 1) * 100 AS window_return
    FROM {BARS} b ASOF JOIN {BARS} s ON b.symbol = s.symbol AND b.date - 30 <= s.date"""

ASSET_SCORECARD = f"""
    WITH aged AS (SELECT *, {_RECENCY_RANK} AS age, max(date) OVER (PARTITION BY symbol) AS end_date FROM {RECENT_COMBINED})
    SELECT symbol,
        (first(close ORDER BY age) / nullif(last(close ORDER BY age) FILTER (date >= end_date - 30), 0) - 1) * 100
            AS window_return,
        first(close ORDER BY age) AS latest_close, avg(volatility) FILTER (age <= 7) AS avg_volatility,
        first(market_health ORDER BY age) AS market_health, first(volume ORDER BY age) AS volume
    FROM aged GROUP BY symbol HAVING window_return IS NOT NULL"""

RISK_RETURN = f"SELECT symbol, avg_volatility, window_return, volume, market_health FROM ({ASSET_SCORECARD})"

LATEST_SNAPSHOT = f"SELECT * FROM {COMBINED} QUALIFY {_RECENCY_RANK} = 1"

POSITION_SNAPSHOT = f"""
    SELECT symbol, date, close, returns * 100 AS returns_pct, volatility * 100 AS volatility_pct,
        fear_greed, market_health
    FROM ({LATEST_SNAPSHOT})"""

FORMAT_SNAPSHOT = f"""
    SELECT symbol, date, printf('$%,.2f', close + 0.0) AS close_text, printf('%+.2f%%', returns_pct) AS returns_text,
        printf('%.2f%%', volatility_pct) AS volatility_text, fear_greed::VARCHAR AS score_text,
        CASE WHEN market_health < 0 THEN '$-' ELSE '$' END
            || printf('%,d', printf('%.0f', abs(market_health))::HUGEINT) AS health_text
    FROM ({POSITION_SNAPSHOT})"""

VOLUME_TILES = f"""
    SELECT symbol, value AS volume, change_pct, {compact("value")} AS label
    FROM {latest_change_sql(BARS, "volume", 5, "symbol")}"""

MAX_DRAWDOWN = f"""
    WITH falls AS (
        SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak,
            1 - close / peak AS fall
        FROM {BARS} WHERE close > 0),
    worst AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, date) = 1)
    SELECT symbol, w.fall AS max_drawdown, min(f.date) FILTER (w.fall > 0 AND f.close = w.peak) AS peak_date,
        min(w.date) FILTER (w.fall > 0) AS trough_date,
        min(f.date) FILTER (w.fall > 0 AND f.date > w.date AND f.close >= w.peak) AS recovery_date
    FROM worst w JOIN falls f USING (symbol) GROUP BY symbol, w.fall"""

VOLATILITY_SPIKES = f"""
    SELECT symbol, date, volatility, avg(volatility) OVER past + 3 * stddev_pop(volatility) OVER past AS threshold
    FROM {BARS_WITH_FEATURES}
    WINDOW past AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
    QUALIFY count(volatility) OVER past >= 30 AND volatility - threshold > 1e-9"""

MARKET_BETA = f"""
    WITH moves AS (
        SELECT symbol, returns, median(returns) OVER (PARTITION BY date) AS market
        FROM {BARS_WITH_FEATURES} WHERE returns IS NOT NULL)
    SELECT symbol, count(*) AS day_count,
        CASE WHEN min(market) < max(market) THEN regr_slope(returns, market) END AS beta,
        CASE WHEN min(market) < max(market) THEN regr_intercept(returns, market) END AS alpha,
        {correlation_sql("returns", "market")} AS corr
    FROM moves GROUP BY symbol HAVING day_count >= 30"""

PERIOD_BARS = f"""
    SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start,
        first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
        coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS bar_count
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {BARS}) GROUP BY 1, 2, 3"""

UNPADDED_FEATURES = f"""
    WITH changed AS (
        SELECT symbol, date, close / nullif(lag(close) OVER days, 0) - 1 AS returns,
            volume / nullif(lag(volume) OVER days, 0) - 1 AS volume_change
        FROM {BARS} WINDOW days AS (PARTITION BY symbol ORDER BY date))
    SELECT symbol, date, returns,
        CASE WHEN count(returns) OVER week = 7 THEN stddev_samp(returns) OVER week END AS volatility, volume_change
    FROM changed WINDOW week AS (PARTITION BY symbol ORDER BY date ROWS 6 PRECEDING)"""

DAILY_RETURNS = f"SELECT symbol, date, close, returns FROM {BARS_WITH_FEATURES}"
ROLLING_VOLATILITY = f"SELECT symbol, date, volatility FROM {BARS_WITH_FEATURES}"
VOLUME_CHANGE = f"SELECT symbol, date, volume, volume_change FROM {BARS_WITH_FEATURES}"

PCT_DELTA = f"SELECT * FROM {latest_change_sql(BARS, 'close', 7, 'symbol')}"

TRAILING_MEAN = f"""
    SELECT symbol, avg(volatility) AS avg_volatility
    FROM (SELECT * FROM {COMBINED} QUALIFY {_RECENCY_RANK} <= 7) GROUP BY symbol"""

LATEST_VALUE = f"SELECT symbol, date, close FROM {BARS} QUALIFY date = max(date) OVER (PARTITION BY symbol)"
