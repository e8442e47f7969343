WITH growths AS (
    SELECT bar.symbol, bar_date, (1 + daily_return) * coalesce(product(split_ratio), 1) AS growth
    FROM daily_returns AS bar
    LEFT JOIN (
        SELECT DISTINCT * FROM corporate_actions WHERE isfinite(split_ratio) AND split_ratio > 0
    ) AS action ON action.symbol = bar.symbol AND ex_date > previous_date AND ex_date <= bar_date
    GROUP BY bar.symbol, bar_date, daily_return
)
SELECT sector, bar_date, count(*) AS member_count, avg(growth) AS mean_growth,
       100 * product(avg(growth)) OVER (PARTITION BY sector ORDER BY bar_date) AS index_level
FROM growths JOIN listings USING (symbol)
WHERE sector IS NOT NULL
GROUP BY sector, bar_date
