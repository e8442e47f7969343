WITH polled AS (
    SELECT symbol, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', time))::DATE AS date,
           first(close ORDER BY time DESC, volume DESC NULLS LAST, close DESC) AS tick_close
    FROM ticks LEFT JOIN zones USING (symbol)
    WHERE symbol <> '' AND time IS NOT NULL AND isfinite(close) AND close > 0
    GROUP BY 1, 2
)
SELECT polled.*, close AS bar_close, tick_close / close - 1 AS deviation,
       CASE WHEN close IS NULL THEN 'no_bar'
            WHEN abs(deviation) > 0.001 THEN 'differs'
            ELSE 'agrees' END AS status
FROM polled LEFT JOIN closes ON closes.symbol = polled.symbol AND bar_date = date
