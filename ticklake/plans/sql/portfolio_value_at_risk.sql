WITH splits AS (
    SELECT DISTINCT symbol, ex_date, split_ratio FROM corporate_actions
    WHERE isfinite(split_ratio) AND split_ratio > 0
),
bars AS (
    SELECT c.symbol, bar_date, dense_rank() OVER (ORDER BY bar_date) AS day,
           (daily_return + 1) * coalesce(product(split_ratio), 1) - 1 AS change
    FROM closes c
    LEFT JOIN splits s ON s.symbol = c.symbol AND ex_date > previous_date AND ex_date <= bar_date
    WHERE c.symbol IN (SELECT symbol FROM watchlist)
    GROUP BY c.symbol, bar_date, daily_return
),
losses AS (
    SELECT held.bar_date, held.day, scenario.day AS scenario, count(*) AS holding_count,
           0 - avg(coalesce(past.change, 0)) AS loss
    FROM bars held
    JOIN (SELECT DISTINCT day FROM bars) scenario ON scenario.day - held.day BETWEEN -99 AND 1
    LEFT JOIN bars past ON past.symbol = held.symbol AND past.day = scenario.day
    WHERE held.day > 100
    GROUP BY ALL
),
tails AS (
    SELECT bar_date, holding_count,
           (list(loss ORDER BY loss DESC) FILTER (scenario <= day))[1:5] AS worst,
           max(loss) FILTER (scenario > day) AS next_loss
    FROM losses
    GROUP BY ALL
)
SELECT bar_date, holding_count, worst[5] AS value_at_risk, list_avg(worst) AS expected_shortfall,
       next_loss, next_loss > worst[5] AS breached
FROM tails
