SELECT asset, (floor(ts / 3600) * 3600)::BIGINT AS hour_ts, first(price ORDER BY ts, id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY ts, id) AS close_price,
       count(*) AS trades, sum(notional) AS volume, volume / nullif(sum(abs(size::DOUBLE)), 0) AS vwap
FROM typed_trades WHERE asset IS NOT NULL AND notional IS NOT NULL
GROUP BY asset, hour_ts
