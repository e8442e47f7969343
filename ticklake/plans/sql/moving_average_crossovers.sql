WITH sided AS (
    SELECT symbol, bar_date, close, avg(close) OVER (history ROWS 6 PRECEDING) AS fast_avg,
           avg(close) OVER (history ROWS 29 PRECEDING) AS slow_avg,
           if(fast_avg > slow_avg, 'up', 'down') AS direction
    FROM closes
    WINDOW history AS (PARTITION BY symbol ORDER BY bar_date)
    QUALIFY number >= 30 AND abs(fast_avg - slow_avg) > 1e-9 * slow_avg
),
crossings AS (
    SELECT * FROM sided
    QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, bar_date, direction, close, fast_avg, slow_avg,
       lead(close) OVER (PARTITION BY symbol ORDER BY bar_date) / close - 1 AS return_to_next
FROM crossings
