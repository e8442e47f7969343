WITH judged AS (
    SELECT *, coalesce(isfinite(open + high + low + close) AND least(open, high, low, close) > 0,
                       false) AS has_prices
    FROM ticks
)
SELECT symbol, "timestamp", open, high, low, close, volume, concat_ws(',',
       CASE WHEN coalesce(symbol, '') = '' THEN 'no_symbol' END,
       CASE WHEN time IS NULL THEN 'no_time' END,
       CASE WHEN time > arrival THEN 'future_time' END,
       CASE WHEN NOT has_prices THEN 'bad_price' END,
       CASE WHEN has_prices AND (least(open, close) < low OR greatest(open, close) > high)
            THEN 'bad_range' END,
       CASE WHEN coalesce(volume, -1) < 0 THEN 'bad_volume' END) AS broken_rules
FROM judged
WHERE broken_rules <> ''
