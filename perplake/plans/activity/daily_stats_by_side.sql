SELECT ts, sum(long_notional + short_notional) AS volume, sum(trades)::BIGINT AS trades,
       (sum(sum(trades)) OVER (ORDER BY ts))::BIGINT AS cumulative_trades, sum(traders)::BIGINT AS unique_traders,
       (sum(sum(traders)) OVER (ORDER BY ts))::BIGINT AS cumulative_traders
FROM typed_buckets WHERE feed = 'sided' AND bucket = 'daily' GROUP BY ts
