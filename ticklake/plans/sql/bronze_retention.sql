SELECT if((SELECT max(ingest_ts)::DATE FROM bronze) - ingest_ts::DATE > 30, 'archive', 'active')
           AS tier,
       coalesce(nullif(symbol, ''), 'UNKNOWN') AS route, count(*) AS row_count,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM bronze
GROUP BY 1, 2
