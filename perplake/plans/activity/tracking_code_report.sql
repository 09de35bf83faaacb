SELECT ['day_code', 'day', 'code'][grouping(day, tracking_code) + 1] AS level, day, tracking_code, count(*) AS trades,
       coalesce(sum(fees_paid), 0) AS fees_paid, coalesce(sum(notional), 0) AS volume
FROM (SELECT *, utc_day(ts) AS day FROM typed_trades WHERE tracking_code IS NOT NULL)
GROUP BY GROUPING SETS ((day, tracking_code), (day), (tracking_code))
