WITH published AS (
    SELECT symbol, (symbol, "timestamp", open, high, low, close, volume) AS tick,
           count(*) AS sent, max(sent_at) AS last_sent
    FROM valid_messages
    GROUP BY 1, 2
),
archived AS (
    SELECT (symbol, "timestamp", open, high, low, close, volume) AS tick, count(*) AS copies
    FROM bronze
    WHERE ingest_ts >= (SELECT min(sent_at) FROM topic)
    GROUP BY 1
)
SELECT symbol,
       CASE WHEN copies = sent THEN 'matched'
            WHEN copies > sent THEN 'replayed'
            WHEN last_sent <= (SELECT max(ingest_ts) FROM bronze) THEN 'lost'
            ELSE 'pending' END AS status,
       count(*) AS tick_count, sum(sent)::BIGINT AS sent_count,
       sum(coalesce(copies, 0))::BIGINT AS stored_count
FROM published LEFT JOIN archived ON published.tick IS NOT DISTINCT FROM archived.tick
GROUP BY 1, 2
