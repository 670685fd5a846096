"""DuckDB reference SQL for the market queries."""

from moodtape.queries.inputs_sql import (
    BARS,
    COMBINED,
    BARS_WITH_FEATURES,
    RECENT_COMBINED,
    compact,
    correlation_sql,
    latest_change_sql,
    metric_pairs_sql,
)

DAILY_MARKET_SERIES = f"""
    SELECT date, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count, avg(market_health) AS mean_health,
        coalesce(sum(volume), 0)::BIGINT AS total_volume, avg(volatility) AS mean_volatility
    FROM {COMBINED} GROUP BY date"""

DAILY_HEALTH = f"SELECT date, avg(market_health) AS mean_health FROM {RECENT_COMBINED} GROUP BY date"
DAILY_VOLUME = f"SELECT date, coalesce(sum(volume), 0)::BIGINT AS total_volume FROM {RECENT_COMBINED} GROUP BY date"
DAILY_VOLATILITY = f"""
    SELECT date, avg(volatility) AS mean_volatility FROM {RECENT_COMBINED} WHERE volatility IS NOT NULL GROUP BY date"""

KPI_HEALTH = f"""
    SELECT *, {compact("value")} AS caption FROM {latest_change_sql(f"({DAILY_HEALTH})", "mean_health", 4)}"""
KPI_VOLATILITY = f"""
    SELECT *, printf('%.2f%%', value) AS caption
    FROM {latest_change_sql(f"({DAILY_VOLATILITY})", "(mean_volatility * 100)", 5)}"""
KPI_VOLUME = f"""
    SELECT *, {compact("value")} AS caption FROM {latest_change_sql(f"({DAILY_VOLUME})", "total_volume", 5)}"""

DRIVER_SERIES = f"""
    SELECT symbol, date, unnest(['close', 'volume', 'volatility', 'market_health']) AS metric,
        unnest([close, volume::DOUBLE, volatility, market_health]) AS value
    FROM {RECENT_COMBINED}"""

CORRELATION_MATRIX = f"""
    WITH at_least_one_row AS (SELECT * FROM {COMBINED} RIGHT JOIN (SELECT 1) ON true)
    SELECT metric_x, metric_y, count(x + y) AS pair_count, {correlation_sql("x", "y")} AS corr
    FROM {metric_pairs_sql("at_least_one_row")} GROUP BY metric_x, metric_y"""

DAILY_MOVERS = f"""
    SELECT date, CASE WHEN returns > 0 THEN 'gainer' ELSE 'loser' END AS side,
        (row_number() OVER (PARTITION BY date, side ORDER BY abs(returns) DESC, symbol))::INT AS position,
        symbol, returns
    FROM {BARS_WITH_FEATURES} WHERE returns <> 0 QUALIFY position <= 10"""

LIQUIDITY_CONCENTRATION = f"""
    WITH ranked AS (
        SELECT date, symbol, volume, row_number() OVER largest AS place, sum(volume) OVER largest AS so_far,
            sum(volume) OVER (PARTITION BY date) AS total
        FROM {BARS} WHERE volume > 0 WINDOW largest AS (PARTITION BY date ORDER BY volume DESC, symbol))
    SELECT date, count(*) AS symbol_count, total::BIGINT AS total_volume, arg_min(symbol, place) AS top_symbol,
        max(volume) / total AS top_share, min(place) FILTER (so_far * 10 >= total * 9) AS symbols_for_90
    FROM ranked GROUP BY date, total"""

FILTER_LOOKBACK = f"SELECT * FROM {RECENT_COMBINED}"
MARKET_HEALTH = f"SELECT symbol, date, volume, volatility, fear_greed, market_health FROM {COMBINED}"
CHRONOLOGICAL = f"SELECT * FROM {COMBINED} ORDER BY date, symbol, fear_greed"
COMPACT_NUMBER = f"SELECT date, total_volume, {compact('total_volume')} AS label FROM ({DAILY_MARKET_SERIES})"
