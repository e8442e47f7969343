-- Tables that every other statement may use. Instants are plain timestamps in UTC.
WITH bronze AS (
    SELECT symbol, "timestamp", open, high, low, close, volume,
           make_timestamp(epoch_us(ingest_ts)) AS ingest_ts
    FROM bronze_ticks
),
topic AS (
    SELECT topic_partition, topic_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, value,
           try(decode(value)) AS body
    FROM tick_messages
),
json_objects AS (
    -- DuckDB tolerates infinities and a comma before a closing bracket, and JSON does not.
    SELECT body, try(body::JSON) AS doc
    FROM (SELECT body FROM topic UNION SELECT body FROM bronze_objects)
    WHERE try(json_type(body)) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]|[Ii]')
),
valid_bodies AS (
    SELECT body, doc, doc ->> 'symbol' AS symbol, doc ->> 'timestamp' AS "timestamp",
           try_cast(doc ->> 'open' AS DOUBLE) AS open, try_cast(doc ->> 'high' AS DOUBLE) AS high,
           try_cast(doc ->> 'low' AS DOUBLE) AS low, try_cast(doc ->> 'close' AS DOUBLE) AS close,
           try_cast(doc ->> 'volume' AS BIGINT) AS volume
    FROM json_objects
    WHERE body NOT IN (
        SELECT body
        FROM json_objects, unnest(json_keys(doc)) AS fields(name)
        WHERE json_type(doc -> name) <> 'NULL' AND CASE
            WHEN name IN ('symbol', 'timestamp') THEN json_type(doc -> name) <> 'VARCHAR'
            WHEN name IN ('open', 'high', 'low', 'close')
                THEN json_type(doc -> name) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     AND (doc ->> name) <> 'NaN'
            WHEN name = 'volume'
                THEN json_type(doc -> name) NOT IN ('BIGINT', 'UBIGINT')
                     OR try_cast(doc ->> name AS BIGINT) IS NULL
        END
    )
),
times AS (
    SELECT "timestamp",
           try_cast(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00') AS TIMESTAMP)
           - to_minutes(CASE part.sign WHEN '-' THEN -1 ELSE 1 END
                        * (60 * ('0' || part.hours)::INT + ('0' || part.minutes)::INT)) AS time
    FROM (
        SELECT "timestamp", regexp_extract(
            "timestamp",
            '^\s*(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)'
            || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?\s*$',
            ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
        FROM (SELECT "timestamp" FROM bronze UNION SELECT "timestamp" FROM valid_bodies)
    )
),
timed_bronze AS (SELECT * FROM bronze LEFT JOIN times USING ("timestamp")),
ticks AS (
    SELECT symbol, "timestamp", open, high, low, close, volume, time, min(ingest_ts) AS arrival
    FROM timed_bronze
    GROUP BY ALL
),
silver AS (
    SELECT nullif(symbol, '') AS symbol, time AS event_timestamp, open, high, low, close, volume
    FROM ticks
),
on_time_ticks AS (
    SELECT DISTINCT symbol, "timestamp", open, high, low, close, volume, time
    FROM timed_bronze
    WHERE ingest_ts BETWEEN time AND time + INTERVAL 5 DAY
),
valid_messages AS (
    SELECT * FROM topic JOIN valid_bodies USING (body) LEFT JOIN times USING ("timestamp")
),
reachable_objects AS (
    SELECT * FROM bronze_objects WHERE regexp_full_match(object_key, 'bronze/[^/]+/[^/]+\.json')
),
zones AS (
    SELECT symbol, time_zone FROM listings WHERE time_zone IN (SELECT name FROM pg_timezone_names())
),
sessions AS (
    SELECT exchange_code, session_date, make_timestamp(epoch_us(open_ts)) AS open_ts,
           make_timestamp(epoch_us(close_ts)) AS close_ts
    FROM market_sessions
),
minute_fetches AS (
    SELECT DISTINCT symbol, make_timestamp(epoch_us(bar_ts)) AS bar_ts, open, high, low, close,
           volume, make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM minute_bars
),
latest_minutes AS (
    SELECT * FROM minute_fetches
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY fetched_at DESC) = 1
),
priced_minutes AS (
    SELECT * FROM latest_minutes
    WHERE isfinite(open + high + low + close) AND least(open, high, low, close) > 0
),
latest_days AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1
),
closes AS (
    SELECT symbol, bar_date, close, volume, row_number() OVER history AS number,
           lag(bar_date) OVER history AS previous_date,
           close / lag(close) OVER history - 1 AS daily_return
    FROM latest_days
    WHERE isfinite(close) AND close > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY bar_date)
),
daily_returns AS (SELECT * FROM closes WHERE daily_return IS NOT NULL)
