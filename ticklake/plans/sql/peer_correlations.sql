WITH peers AS (SELECT * FROM daily_returns JOIN listings USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, peer_group_id, count(*) AS day_count,
       corr(a.daily_return, b.daily_return) AS correlation,
       covar_samp(a.daily_return, b.daily_return) AS covariance
FROM peers AS a JOIN peers AS b USING (peer_group_id, bar_date)
WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3
HAVING count(*) >= 30
   AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
