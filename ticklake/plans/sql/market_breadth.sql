SELECT bar_date, level, if(level <> 'market', exchange_code, NULL) AS exchange_code,
       if(level = 'sector', sector, NULL) AS sector,
       count(*) FILTER (daily_return > 0) AS advancers,
       count(*) FILTER (daily_return < 0) AS decliners,
       count(*) FILTER (daily_return = 0) AS unchanged, avg(daily_return) AS mean_return
FROM daily_returns LEFT JOIN listings USING (symbol),
     (VALUES ('sector'), ('exchange'), ('market')) AS levels(level)
GROUP BY 1, 2, 3, 4
