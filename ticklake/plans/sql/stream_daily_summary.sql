SELECT nullif(symbol, '') AS symbol, time::DATE AS date,
       first(close ORDER BY time DESC, volume DESC NULLS LAST, close DESC NULLS LAST)
           AS daily_close,
       max(high) AS daily_high, min(low) AS daily_low, max(volume) AS volume
FROM on_time_ticks
WHERE time::DATE + INTERVAL 6 DAY <= (SELECT max(time) FROM on_time_ticks)
GROUP BY 1, 2
