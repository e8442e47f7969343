SELECT symbol, count(*) AS pair_count, regr_slope(daily_return, market) AS beta,
       regr_intercept(daily_return, market) AS alpha, corr(daily_return, market) AS correlation
FROM daily_returns
JOIN (SELECT bar_date, daily_return AS market FROM daily_returns WHERE symbol = 'ZMKT')
    USING (bar_date)
WHERE symbol <> 'ZMKT'
GROUP BY symbol
HAVING count(*) >= 30 AND count(DISTINCT daily_return) > 1 AND count(DISTINCT market) > 1
