SELECT utc_day(ts) AS day, sum(volume) AS volume, sum(trades)::BIGINT AS trades
FROM typed_buckets WHERE feed = 'minute' AND ts > 1654063200 GROUP BY day
