WITH factors AS (
    SELECT action.symbol, ex_date,
           if(isfinite(split_ratio) AND split_ratio > 0, 1 / split_ratio, 1)
           * if(dividend > 0 AND dividend < close, 1 - dividend / close, 1) AS factor
    FROM (SELECT DISTINCT * FROM corporate_actions) AS action
    ASOF LEFT JOIN closes ON closes.symbol = action.symbol AND ex_date > bar_date
)
SELECT closes.symbol, bar_date, close, coalesce(product(factor), 1) AS adjustment,
       close * adjustment AS adjusted_close
FROM closes LEFT JOIN factors ON factors.symbol = closes.symbol AND ex_date > bar_date
GROUP BY 1, 2, 3
