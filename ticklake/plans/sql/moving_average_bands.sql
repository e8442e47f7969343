SELECT symbol, bar_date, close, avg(close) OVER recent AS middle_band,
       middle_band + 2 * stddev_pop(close) OVER recent AS upper_band,
       middle_band - 2 * stddev_pop(close) OVER recent AS lower_band,
       CASE WHEN close - upper_band > 1e-9 * close THEN 1
            WHEN lower_band - close > 1e-9 * close THEN -1
            ELSE 0 END AS breakout
FROM closes
WINDOW recent AS (PARTITION BY symbol ORDER BY bar_date ROWS 19 PRECEDING)
QUALIFY number >= 20
