WITH troughs AS (
    SELECT symbol, peak, 1 - close / peak AS depth, if(depth > 0, bar_date, NULL) AS trough_date
    FROM (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, bar_date) = 1
)
SELECT symbol, depth AS max_drawdown,
       min(bar_date) FILTER (close = peak AND depth > 0) AS peak_date, trough_date,
       min(bar_date) FILTER (close >= peak AND bar_date > trough_date) AS recovery_date
FROM troughs JOIN closes USING (symbol)
GROUP BY symbol, depth, trough_date
