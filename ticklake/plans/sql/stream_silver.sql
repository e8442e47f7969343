SELECT nullif(symbol, '') AS symbol, time AS event_timestamp, open, high, low, close, volume
FROM on_time_ticks
