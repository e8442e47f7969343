SELECT symbol, bar_ts, open, high, low, close, volume
FROM latest_minutes
WHERE symbol IN (SELECT symbol FROM watchlist)
QUALIFY bar_ts::DATE = max(bar_ts::DATE) OVER (PARTITION BY symbol)
