SELECT nullif(symbol, '') AS symbol, time AS event_timestamp, open, high, low, close, volume,
       bool_and(from_topic) AS added
FROM (
    SELECT *, false AS from_topic FROM ticks
    UNION ALL BY NAME
    SELECT *, true AS from_topic FROM valid_messages
) AS offered
GROUP BY offered.symbol, "timestamp", time, open, high, low, close, volume
