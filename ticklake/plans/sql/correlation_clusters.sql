WITH RECURSIVE members AS (SELECT * FROM daily_returns JOIN listings USING (symbol)),
links AS (
    SELECT a.symbol AS source, b.symbol AS target
    FROM members AS a JOIN members AS b USING (sector, bar_date)
    GROUP BY 1, 2
    HAVING count(*) >= 60 AND corr(a.daily_return, b.daily_return) >= 0.6
       AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
),
reach(symbol, reached) AS (
    SELECT symbol, symbol FROM listings
    UNION
    SELECT symbol, target FROM reach JOIN links ON source = reached
)
SELECT symbol, min(reached) AS cluster_symbol, count(*) AS cluster_size FROM reach GROUP BY symbol
