WITH wanted AS (
    SELECT symbol, date
    FROM (SELECT symbol, min(bar_date) AS since, max(bar_date) AS until FROM closes GROUP BY 1)
    JOIN (SELECT DISTINCT session_date AS date FROM sessions) ON date BETWEEN since AND until
)
SELECT wanted.symbol, date, close, bar_date AS source_date, bar_date < date AS filled
FROM wanted ASOF JOIN closes ON closes.symbol = wanted.symbol AND date >= bar_date
