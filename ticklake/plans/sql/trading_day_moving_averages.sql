SELECT symbol, bar_date, close, avg(close) OVER (history ROWS 6 PRECEDING) AS avg_7,
       avg(close) OVER (history ROWS 49 PRECEDING) AS avg_50,
       avg(close) OVER (history ROWS 199 PRECEDING) AS avg_200
FROM closes
WINDOW history AS (PARTITION BY symbol ORDER BY bar_date)
