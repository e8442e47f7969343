SELECT topic_partition, topic_offset, symbol, "timestamp", open, high, low, close, volume,
       coalesce(nullif(symbol, ''), 'UNKNOWN') AS route,
       'bronze/' || route || strftime(sent_at, '/%Y-%m-%d_%H-%M-%S-%f.json') AS object_key,
       body AS raw
FROM valid_messages
