WITH labelled AS (
    SELECT *, (epoch(bar_date) - epoch(timezone(coalesce(time_zone, 'UTC'), bar_date::TIMESTAMP)))
              ::BIGINT // 60 AS east
    FROM latest_days LEFT JOIN zones USING (symbol)
    WHERE symbol IN (SELECT symbol FROM watchlist) AND try_cast(trunc(volume) AS BIGINT) IS NOT NULL
)
SELECT symbol,
       printf('%s 00:00:00%s%02d:%02d', bar_date::VARCHAR, if(east < 0, '-', '+'),
              abs(east) // 60, abs(east) % 60) AS "timestamp",
       open, high, low, close, trunc(volume)::BIGINT AS volume
FROM labelled
