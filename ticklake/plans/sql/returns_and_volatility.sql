SELECT symbol, bar_date, daily_return, close / first(close) OVER history - 1 AS cumulative_return,
       CASE WHEN number > 20
            THEN stddev_samp(daily_return) OVER (history ROWS 19 PRECEDING) * sqrt(252)
       END AS volatility_20
FROM closes
WINDOW history AS (PARTITION BY symbol ORDER BY bar_date)
