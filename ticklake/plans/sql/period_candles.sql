WITH candles AS (
    SELECT symbol, period, date_trunc(period, bar_date)::DATE AS period_start,
           arg_min(open, bar_date) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, bar_date) AS close, sum(volume) FILTER (isfinite(volume)) AS volume
    FROM latest_days, (VALUES ('week'), ('month'), ('quarter')) AS periods(period)
    WHERE isfinite(open + high + low + close) AND least(open, high, low, close) > 0
    GROUP BY 1, 2, 3
)
SELECT *, close / lag(close) OVER (PARTITION BY symbol, period ORDER BY period_start) - 1
              AS period_return
FROM candles
