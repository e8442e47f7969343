SELECT symbol, time AS event_timestamp, close, volume, median(close) OVER same_day AS median_close,
       close / median_close AS ratio
FROM ticks
WHERE symbol <> '' AND time IS NOT NULL AND isfinite(close)
WINDOW same_day AS (PARTITION BY symbol, time::DATE)
QUALIFY count(*) OVER same_day >= 5 AND median_close > 0 AND ratio NOT BETWEEN 0.8 AND 1.25
