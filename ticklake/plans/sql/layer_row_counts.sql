SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT nullif(symbol, '')) AS symbol_count
FROM bronze
UNION ALL
SELECT 'silver', count(*), count(DISTINCT symbol) FROM silver
UNION ALL
SELECT 'gold_summary', count(*), count(symbol) FROM (SELECT DISTINCT symbol FROM silver)
UNION ALL
SELECT 'gold_daily', count(*), count(DISTINCT symbol)
FROM (SELECT DISTINCT symbol, event_timestamp::DATE FROM silver WHERE event_timestamp IS NOT NULL)
