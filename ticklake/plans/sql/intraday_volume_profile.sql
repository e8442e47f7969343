WITH shares AS (
    SELECT exchange_code, volume,
           ((epoch_us(bar_ts) - epoch_us(open_ts)) // 1800000000)::INT AS slot,
           volume / sum(volume) OVER (PARTITION BY symbol, session_date) AS share,
           count(DISTINCT (symbol, session_date)) OVER (PARTITION BY exchange_code) AS pairs
    FROM latest_minutes JOIN listings USING (symbol) JOIN sessions USING (exchange_code)
    WHERE isfinite(volume) AND volume > 0 AND open_ts <= bar_ts AND bar_ts < close_ts
)
SELECT exchange_code, slot, count(*) AS bar_count, sum(volume) AS volume,
       sum(share / pairs) AS mean_share
FROM shares
GROUP BY 1, 2
