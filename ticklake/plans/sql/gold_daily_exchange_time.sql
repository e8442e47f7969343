SELECT symbol, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', time))::DATE AS date,
       first(close ORDER BY time DESC, volume DESC NULLS LAST, close DESC NULLS LAST)
           AS daily_close,
       max(high) AS daily_high, min(low) AS daily_low, max(volume) AS volume
FROM (SELECT * REPLACE (nullif(symbol, '') AS symbol) FROM ticks) LEFT JOIN zones USING (symbol)
WHERE time IS NOT NULL
GROUP BY 1, 2
