WITH standing AS (
    SELECT symbol, epoch_us(arrival) AS since, max(close) AS close, count(*) AS ticks,
           lead(since) OVER (PARTITION BY symbol ORDER BY since) - since AS stood
    FROM ticks
    WHERE symbol <> '' AND isfinite(close) AND close > 0
    GROUP BY 1, 2
)
SELECT symbol, sum(ticks)::BIGINT AS tick_count, (max(since) - min(since)) / 1e6 AS span_seconds,
       sum(close * stood) / sum(stood) AS weighted_close
FROM standing
GROUP BY symbol
