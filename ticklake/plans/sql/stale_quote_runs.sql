WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol
                                 ORDER BY ingest_ts, close NULLS FIRST, volume NULLS FIRST)
              - row_number() OVER (PARTITION BY symbol, close, volume ORDER BY ingest_ts) AS run
    FROM (SELECT DISTINCT symbol, ingest_ts, close, volume FROM bronze WHERE symbol <> '')
)
SELECT symbol, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen, close, volume,
       count(*) AS delivery_count
FROM numbered
GROUP BY symbol, close, volume, run
HAVING count(*) >= 5
