WITH RECURSIVE changes AS (
    SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS change FROM closes
),
steps(symbol, number, bar_date, avg_gain, avg_loss) AS (
    SELECT symbol, max(number), max(bar_date), avg(greatest(change, 0)), avg(greatest(-change, 0))
    FROM changes
    WHERE number BETWEEN 2 AND 15
    GROUP BY symbol
    HAVING count(*) = 14
    UNION ALL
    SELECT changes.symbol, changes.number, changes.bar_date,
           (13 * avg_gain + greatest(change, 0)) / 14, (13 * avg_loss + greatest(-change, 0)) / 14
    FROM steps JOIN changes ON changes.symbol = steps.symbol AND changes.number = steps.number + 1
)
SELECT symbol, bar_date, avg_gain, avg_loss,
       coalesce(100 * avg_gain / nullif(avg_gain + avg_loss, 0), 50) AS rsi
FROM steps
