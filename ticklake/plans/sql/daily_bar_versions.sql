WITH openings AS (
    SELECT *, make_timestamp(epoch_us(fetched_at)) AS valid_from
    FROM (SELECT DISTINCT * FROM daily_bars)
    QUALIFY [open, high, low, close, volume] IS DISTINCT FROM
        lag([open, high, low, close, volume]) OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at)
)
SELECT symbol, bar_date, (row_number() OVER bar)::INT AS version, open, high, low, close, volume,
       valid_from, lead(valid_from) OVER bar AS valid_to
FROM openings
WINDOW bar AS (PARTITION BY symbol, bar_date ORDER BY valid_from)
