SELECT nullif(symbol, '') AS symbol, avg(close) AS avg_closing_price, max(high) AS max_high_price,
       min(low) AS min_low_price, count(volume) AS total_records
FROM on_time_ticks
GROUP BY 1
