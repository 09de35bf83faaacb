WITH reported AS (
    SELECT utc_day(ts) AS day, sum(trades)::BIGINT AS trades, sum(volume)::DOUBLE AS volume
    FROM typed_buckets WHERE feed = 'v2' AND period = 86400 AND asset = '' GROUP BY day
), observed AS (
    SELECT utc_day(ts) AS day, count(*) AS trades, sum(notional) AS volume FROM typed_trades GROUP BY day
)
SELECT day, coalesce(r.trades, 0) AS reported_trades, coalesce(o.trades, 0) AS observed_trades,
       coalesce(r.volume, 0) AS reported_volume, coalesce(o.volume, 0) AS observed_volume,
       observed_volume / nullif(reported_volume, 0) AS volume_coverage
FROM reported r FULL JOIN observed o USING (day)
