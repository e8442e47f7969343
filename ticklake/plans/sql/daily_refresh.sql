SELECT nullif(symbol, '') AS symbol, avg(close) AS avg_closing_price, max(high) AS max_high_price,
       min(low) AS min_low_price, count(volume) AS total_records
FROM (
    SELECT DISTINCT symbol, "timestamp", open, high, low, close, volume
    FROM reachable_objects JOIN valid_bodies USING (body)
)
GROUP BY 1
