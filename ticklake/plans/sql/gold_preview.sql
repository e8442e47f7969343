SELECT symbol, avg(close) AS avg_closing_price, max(high) AS max_high_price,
       min(low) AS min_low_price, count(volume) AS total_records
FROM silver
GROUP BY symbol
ORDER BY symbol NULLS FIRST
LIMIT 20
