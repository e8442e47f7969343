WITH gaps AS (
    SELECT symbol, sent_at,
           sent_at - lag(sent_at) OVER (PARTITION BY symbol ORDER BY sent_at) AS pause
    FROM valid_messages
    WHERE symbol <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY symbol ORDER BY sent_at) AS session
    FROM gaps
)
SELECT symbol, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS message_count
FROM numbered
GROUP BY symbol, session
