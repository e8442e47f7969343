WITH states AS (
    SELECT nullif(symbol, '') AS symbol, time::DATE AS date, is_final,
           first(close ORDER BY time DESC, volume DESC NULLS LAST, close DESC NULLS LAST)
               AS daily_close,
           max(high) AS daily_high, min(low) AS daily_low, max(volume) AS volume
    FROM ticks, (VALUES (false), (true)) AS stages(is_final)
    WHERE time IS NOT NULL AND (is_final OR arrival < TIMESTAMP '2025-03-19 16:00:00')
    GROUP BY 1, 2, 3
)
SELECT latest.* EXCLUDE (is_final),
       CASE WHEN earlier.date IS NULL THEN 'inserted'
            WHEN earlier.daily_close IS DISTINCT FROM latest.daily_close
              OR earlier.daily_high IS DISTINCT FROM latest.daily_high
              OR earlier.daily_low IS DISTINCT FROM latest.daily_low
              OR earlier.volume IS DISTINCT FROM latest.volume THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (FROM states WHERE is_final) AS latest
LEFT JOIN (FROM states WHERE NOT is_final) AS earlier
       ON earlier.symbol IS NOT DISTINCT FROM latest.symbol AND earlier.date = latest.date
