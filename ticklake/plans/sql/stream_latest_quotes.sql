SELECT symbol, time AS event_timestamp, open, high, low, close, volume, sent_at
FROM valid_messages
WHERE symbol <> '' AND isfinite(close) AND close > 0 AND time <= sent_at
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY time DESC, volume DESC NULLS LAST, sent_at DESC, topic_partition DESC, topic_offset DESC
) = 1
