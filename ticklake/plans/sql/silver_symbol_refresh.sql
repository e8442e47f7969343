SELECT nullif(symbol, '') AS symbol,
       coalesce(symbol <> '' AND symbol IN (SELECT symbol FROM watchlist), false) AS refreshed,
       count(*) AS row_count, max(time) AS last_event
FROM ticks
WHERE refreshed OR arrival < TIMESTAMP '2025-03-17'
GROUP BY 1, 2
