WITH priced AS (SELECT * FROM ticks WHERE symbol <> '' AND isfinite(close) AND close > 0),
fund AS (
    SELECT arrival AS quoted_at, max(close) AS quote FROM priced WHERE symbol = 'ZMKT' GROUP BY 1
)
SELECT symbol, arrival, close,
       if(quoted_at >= arrival - INTERVAL 30 MINUTE, quoted_at, NULL) AS index_arrival,
       if(index_arrival IS NOT NULL, quote, NULL) AS index_close,
       close / index_close AS relative_price
FROM (FROM priced WHERE symbol <> 'ZMKT') ASOF LEFT JOIN fund ON arrival >= quoted_at
