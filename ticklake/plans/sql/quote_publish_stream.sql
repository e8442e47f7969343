SELECT symbol, strftime(bar_ts, '%Y-%m-%d %H:%M:%S+00:00') AS "timestamp", open, high, low, close,
       try_cast(trunc(volume) AS BIGINT) AS volume, fetched_at
FROM minute_fetches AS bar
WHERE symbol IN (SELECT symbol FROM watchlist)
QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY bar_ts DESC) = 1
    AND try_cast(trunc(bar.volume) AS BIGINT) IS NOT NULL
