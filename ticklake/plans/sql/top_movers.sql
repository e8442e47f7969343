SELECT bar_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER ranking)::INT AS place, symbol, close, daily_return
FROM daily_returns
WHERE daily_return <> 0
WINDOW ranking AS (PARTITION BY bar_date, daily_return > 0 ORDER BY abs(daily_return) DESC, symbol)
QUALIFY place <= 10
