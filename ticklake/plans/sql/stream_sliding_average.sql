SELECT symbol, time_bucket(INTERVAL 5 MINUTE, sent_at) - to_minutes(earlier) AS period_start,
       count(*) AS message_count, avg(close) AS avg_close, min(close) AS min_close,
       max(close) AS max_close
FROM valid_messages, (VALUES (0), (5), (10)) AS overlaps_by(earlier)
WHERE symbol <> '' AND isfinite(close) AND close > 0
GROUP BY 1, 2
