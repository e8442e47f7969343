WITH last_bars AS (
    SELECT * FROM latest_minutes QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY symbol)
)
SELECT symbol, entry_count,
       CASE WHEN bar_ts IS NULL THEN 'no_bars'
            WHEN try_cast(trunc(volume) AS BIGINT) IS NULL THEN 'unusable_bar'
            ELSE 'published' END AS status,
       bar_ts AS last_bar,
       CASE WHEN bar_ts IS NULL AND upper(trim(symbol)) IN (SELECT symbol FROM last_bars)
            THEN upper(trim(symbol)) END AS suggestion
FROM (SELECT symbol, count(*) AS entry_count FROM watchlist GROUP BY symbol)
LEFT JOIN last_bars USING (symbol)
