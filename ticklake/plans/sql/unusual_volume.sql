SELECT symbol, bar_date, volume, median(volume) OVER earlier AS usual_volume,
       volume / usual_volume AS volume_ratio
FROM latest_days
WHERE isfinite(volume) AND volume > 0
WINDOW earlier AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND volume > 3 * usual_volume
