SELECT symbol, run_date, count(*) OVER (PARTITION BY symbol, run_date) AS new_ticks,
       avg(close) OVER to_date AS avg_closing_price, max(high) OVER to_date AS max_high_price,
       min(low) OVER to_date AS min_low_price, count(volume) OVER to_date AS total_records
FROM (SELECT * REPLACE (nullif(symbol, '') AS symbol), arrival::DATE AS run_date FROM ticks)
WINDOW to_date AS (PARTITION BY symbol ORDER BY run_date)
QUALIFY row_number() OVER (PARTITION BY symbol, run_date) = 1
