SELECT 'symbol' AS column_name, 'string' AS data_type, count(*) AS row_count,
       count(*) - count(symbol) AS null_count, 0::BIGINT AS nan_count,
       count(DISTINCT symbol) AS distinct_count
FROM silver
UNION ALL
SELECT 'event_timestamp', 'timestamp', count(*), count(*) - count(event_timestamp), 0,
       count(DISTINCT event_timestamp)
FROM silver
UNION ALL
SELECT 'open', 'double', count(*), count(*) - count(open), count(*) FILTER (isnan(open)),
       count(DISTINCT open)
FROM silver
UNION ALL
SELECT 'high', 'double', count(*), count(*) - count(high), count(*) FILTER (isnan(high)),
       count(DISTINCT high)
FROM silver
UNION ALL
SELECT 'low', 'double', count(*), count(*) - count(low), count(*) FILTER (isnan(low)),
       count(DISTINCT low)
FROM silver
UNION ALL
SELECT 'close', 'double', count(*), count(*) - count(close), count(*) FILTER (isnan(close)),
       count(DISTINCT close)
FROM silver
UNION ALL
SELECT 'volume', 'bigint', count(*), count(*) - count(volume), 0, count(DISTINCT volume)
FROM silver
