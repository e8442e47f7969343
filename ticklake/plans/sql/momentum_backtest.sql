WITH splits AS (
    SELECT DISTINCT symbol, ex_date, split_ratio FROM corporate_actions
    WHERE isfinite(split_ratio) AND split_ratio > 0
),
prices AS (
    SELECT c.symbol, bar_date, close * coalesce(product(split_ratio), 1) AS price
    FROM closes c LEFT JOIN splits s ON s.symbol = c.symbol AND ex_date <= bar_date
    GROUP BY c.symbol, bar_date, close
),
days AS (SELECT DISTINCT bar_date FROM closes),
months AS (
    SELECT min(bar_date) AS start, lag(min(bar_date), 3) OVER (ORDER BY min(bar_date)) AS earlier
    FROM days GROUP BY date_trunc('month', bar_date)
),
holdings AS (
    SELECT start, now.symbol, now.price AS entry_price
    FROM months JOIN prices now ON now.bar_date = start
    ASOF JOIN prices past ON past.symbol = now.symbol AND earlier >= past.bar_date
    WHERE earlier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY start ORDER BY now.price / past.price DESC, now.symbol)
            <= ceil(count(*) OVER (PARTITION BY start) / 10)
),
gains AS (
    SELECT days.bar_date, avg(price / entry_price) AS gain
    FROM days ASOF JOIN months ON days.bar_date > months.start
    JOIN holdings USING (start)
    ASOF JOIN prices ON prices.symbol = holdings.symbol AND days.bar_date >= prices.bar_date
    GROUP BY days.bar_date
)
SELECT bar_date,
       coalesce((
           SELECT product(gain) FROM gains
           WHERE gains.bar_date = days.bar_date
              OR gains.bar_date < days.bar_date AND gains.bar_date IN (SELECT start FROM months)
       ), 1) AS equity,
       (
           SELECT count(*) FROM holdings
           WHERE date_trunc('month', start) = date_trunc('month', days.bar_date)
       ) AS holding_count
FROM days
