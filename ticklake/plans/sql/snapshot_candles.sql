WITH hours AS (
    SELECT symbol, time::DATE AS date, date_trunc('hour', arrival) AS hour_start,
           first(close ORDER BY arrival, volume, close) AS open, max(close) AS high,
           min(close) AS low, last(close ORDER BY arrival, volume, close) AS close,
           max(max(volume)) OVER (PARTITION BY symbol, date ORDER BY hour_start) AS reached,
           count(*) AS tick_count
    FROM ticks
    WHERE symbol <> '' AND time IS NOT NULL AND isfinite(close) AND close > 0 AND volume >= 0
    GROUP BY 1, 2, 3
)
SELECT symbol, date, hour_start, open, high, low, close,
       reached - lag(reached, 1, 0) OVER (PARTITION BY symbol, date ORDER BY hour_start) AS traded,
       tick_count
FROM hours
