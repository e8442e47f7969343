WITH days AS (
    SELECT nullif(symbol, '') AS symbol, time::DATE AS date,
           first(close ORDER BY time DESC, volume DESC NULLS LAST, close DESC NULLS LAST)
               AS daily_close,
           max(high) AS daily_high, min(low) AS daily_low, max(volume) AS volume
    FROM ticks
    WHERE time IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, avg(daily_close) OVER week AS avg_price_7day
FROM days
WINDOW week AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
