SELECT symbol, bar_ts::DATE AS date, arg_min(open, bar_ts) AS daily_open,
       arg_max(close, bar_ts) AS daily_close, max(high) AS daily_high, min(low) AS daily_low,
       sum(volume) FILTER (isfinite(volume)) AS volume, count(*) AS bar_count
FROM priced_minutes
GROUP BY 1, 2
