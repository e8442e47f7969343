SELECT symbol, count(*) AS bronze_rows,
       count(DISTINCT ("timestamp", open, high, low, close, volume)) AS distinct_ticks,
       count(DISTINCT (time, open, high, low, close, volume)) AS distinct_quotes,
       count(DISTINCT time) AS distinct_times,
       (bronze_rows - distinct_ticks) / bronze_rows AS repeat_share
FROM timed_bronze
GROUP BY symbol
