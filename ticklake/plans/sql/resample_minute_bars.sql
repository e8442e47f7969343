SELECT symbol, width_minutes, time_bucket(to_minutes(width_minutes), bar_ts) AS period_start,
       arg_min(open, bar_ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_ts) AS close, sum(volume) FILTER (isfinite(volume)) AS volume,
       count(*) AS bar_count
FROM priced_minutes, (VALUES (5), (15), (60)) AS widths(width_minutes)
GROUP BY 1, 2, 3
