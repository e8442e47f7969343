SELECT symbol, bar_ts, close, sum(weight) OVER so_far AS running_volume,
       sum(weight * (high + low + close) / 3) OVER so_far / nullif(running_volume, 0) AS vwap
FROM (SELECT *, if(isfinite(volume) AND volume > 0, volume, 0) AS weight FROM priced_minutes)
WINDOW so_far AS (PARTITION BY symbol, bar_ts::DATE ORDER BY bar_ts)
