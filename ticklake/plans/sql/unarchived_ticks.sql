WITH sent AS (
    SELECT symbol, "timestamp", open, high, low, close, volume, min(sent_at) AS ingest_ts
    FROM valid_messages
    GROUP BY symbol, "timestamp", open, high, low, close, volume
    HAVING max(sent_at) <= (SELECT max(ingest_ts) FROM bronze)
)
SELECT * FROM sent
ANTI JOIN (SELECT * FROM bronze WHERE ingest_ts >= (SELECT min(sent_at) FROM topic)) AS kept
    ON kept.symbol IS NOT DISTINCT FROM sent.symbol
    AND kept."timestamp" IS NOT DISTINCT FROM sent."timestamp"
    AND kept.open IS NOT DISTINCT FROM sent.open AND kept.high IS NOT DISTINCT FROM sent.high
    AND kept.low IS NOT DISTINCT FROM sent.low AND kept.close IS NOT DISTINCT FROM sent.close
    AND kept.volume IS NOT DISTINCT FROM sent.volume
