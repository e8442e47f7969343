WITH judged AS (
    SELECT *, coalesce(
        symbol <> '' AND time <= arrival AND volume >= 0
        AND isfinite(open + high + low + close) AND least(open, high, low, close) > 0
        AND open BETWEEN low AND high AND close BETWEEN low AND high, false) AS passes
    FROM ticks
)
SELECT nullif(symbol, '') AS symbol, count(*) AS tick_count,
       count(*) FILTER (NOT passes) AS failing_count,
       avg(close) AS avg_closing_price, avg(close) FILTER (passes) AS checked_avg_close,
       max(high) AS max_high_price, max(high) FILTER (passes) AS checked_max_high,
       min(low) AS min_low_price, min(low) FILTER (passes) AS checked_min_low
FROM judged
GROUP BY nullif(symbol, '')
HAVING failing_count > 0
