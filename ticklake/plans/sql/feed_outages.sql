WITH covered AS (
    SELECT * FROM sessions
    WHERE open_ts < close_ts AND open_ts >= (SELECT min(ingest_ts) FROM bronze)
      AND close_ts <= (SELECT max(ingest_ts) FROM bronze)
),
marks AS (
    SELECT exchange_code, session_date, unnest([open_ts, close_ts]) AS mark FROM covered
    UNION
    SELECT exchange_code, session_date, ingest_ts
    FROM bronze JOIN listings USING (symbol) JOIN covered USING (exchange_code)
    WHERE ingest_ts BETWEEN open_ts AND close_ts
)
SELECT exchange_code, session_date, mark AS gap_start,
       lead(mark) OVER (PARTITION BY exchange_code, session_date ORDER BY mark) AS gap_end,
       (epoch_us(gap_end) - epoch_us(mark)) / 1e6 AS gap_seconds
FROM marks
QUALIFY gap_seconds > 900
