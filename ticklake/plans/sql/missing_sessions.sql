WITH expected AS (
    SELECT spans.symbol, session_date, closes.close IS NULL AS is_missing,
           count(closes.close) OVER (PARTITION BY spans.symbol ORDER BY session_date) AS run
    FROM (SELECT symbol, min(bar_date) AS since, max(bar_date) AS until FROM closes GROUP BY 1)
        AS spans
    JOIN listings USING (symbol)
    JOIN sessions USING (exchange_code)
    LEFT JOIN closes ON closes.symbol = spans.symbol AND bar_date = session_date
    WHERE session_date BETWEEN since AND until
)
SELECT symbol, min(session_date) AS first_missing, max(session_date) AS last_missing,
       count(*) AS session_count
FROM expected
WHERE is_missing
GROUP BY symbol, run
