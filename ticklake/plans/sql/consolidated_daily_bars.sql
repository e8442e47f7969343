WITH offers AS (
    SELECT symbol, bar_date AS date, open, high, low, close,
           CASE WHEN isfinite(volume) THEN volume END AS volume, 'daily' AS source
    FROM latest_days
    WHERE isfinite(open + high + low + close) AND least(open, high, low, close) > 0
    UNION ALL
    SELECT symbol, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', bar_ts))::DATE,
           arg_min(open, bar_ts), max(high), min(low), arg_max(close, bar_ts),
           sum(volume) FILTER (isfinite(volume)), 'minute'
    FROM priced_minutes LEFT JOIN zones USING (symbol)
    GROUP BY 1, 2
    UNION ALL
    SELECT symbol, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', time))::DATE AS date,
           open, high, low, close, volume::DOUBLE, 'tick'
    FROM ticks LEFT JOIN zones USING (symbol)
    WHERE time IS NOT NULL
      AND isfinite(open + high + low + close) AND least(open, high, low, close) > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, date
        ORDER BY time DESC, volume DESC NULLS LAST, close DESC, high DESC, low DESC, open DESC)
)
SELECT *, (count(*) OVER (PARTITION BY symbol, date))::INT AS source_count
FROM offers
WHERE symbol <> '' AND date IN (SELECT session_date FROM sessions)
QUALIFY source = min(source) OVER (PARTITION BY symbol, date)
