"""DuckDB reference SQL for the model queries expressible in SQL. The others are covered by accuracy tests."""

from moodtape.queries.inputs_sql import BARS_WITH_FEATURES

CLIPPED_VOLATILITY_THRESHOLD = f"""
    WITH RECURSIVE pool AS MATERIALIZED (SELECT volatility AS v FROM {BARS_WITH_FEATURES} WHERE volatility IS NOT NULL),
    remaining AS (
        SELECT 1 AS round_no, v FROM pool
        UNION ALL
        SELECT round_no + 1, v FROM (
            SELECT *, avg(v) OVER () + 3 * stddev_pop(v) OVER () AS threshold, max(v) OVER () AS highest FROM remaining)
        WHERE v <= threshold AND highest > threshold),
    steps AS (
        SELECT round_no, count(*) AS value_count, avg(v) AS mean, avg(v) + 3 * stddev_pop(v) AS threshold
        FROM remaining GROUP BY round_no)
    SELECT *, value_count - lead(value_count, 1, value_count) OVER (ORDER BY round_no) AS removed FROM steps"""
