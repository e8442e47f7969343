WITH RECURSIVE steps(symbol, number, bar_date, ema_12, ema_26, signal) AS (
    SELECT symbol, number, bar_date, close, close, 0::DOUBLE FROM closes WHERE number = 1
    UNION ALL
    SELECT closes.symbol, closes.number, closes.bar_date,
           ema_12 + 2 / 13 * (close - ema_12) AS fast, ema_26 + 2 / 27 * (close - ema_26) AS slow,
           signal + 2 / 10 * (fast - slow - signal)
    FROM steps JOIN closes ON closes.symbol = steps.symbol AND closes.number = steps.number + 1
)
SELECT symbol, bar_date, ema_12, ema_26, ema_12 - ema_26 AS macd, signal FROM steps
