SELECT symbol, time::DATE AS date, arrival, volume, max(volume) OVER earlier AS earlier_volume
FROM ticks
WHERE symbol <> '' AND time IS NOT NULL AND volume IS NOT NULL
WINDOW earlier AS (PARTITION BY symbol, time::DATE ORDER BY epoch_us(arrival)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY volume < earlier_volume
