SELECT ingest_ts::DATE AS ingest_date, count(*) AS row_count,
       quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.99) AS p99_lag,
       max(lag) AS max_lag, count(*) FILTER (lag > 5 * 86400) AS late_count,
       count(*) FILTER (lag < 0) AS early_count
FROM (SELECT ingest_ts, (epoch_us(ingest_ts) - epoch_us(time)) / 1e6 AS lag FROM timed_bronze)
WHERE lag IS NOT NULL
GROUP BY 1
