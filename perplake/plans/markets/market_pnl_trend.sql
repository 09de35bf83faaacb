WITH samples AS (
    SELECT block, asset, ts, make_timestamp(ts * 1000000) AS sampled_at, market_debt,
           (SELECT coalesce(sum(size), 0) FROM typed_transfers e WHERE e.asset = s.asset AND e.ts <= s.ts)
               AS net_transfers,
           (SELECT coalesce(sum(fees_paid), 0) FROM typed_trades e WHERE e.asset = s.asset AND e.ts <= s.ts)
               AS fees_paid
    FROM market_states s
    WHERE block IN (SELECT unnest(generate_series(72000000, max(block) - 25000, 25000)) FROM chain_blocks)
)
SELECT *, market_debt - net_transfers - fees_paid AS net_pnl, -net_pnl AS staker_pnl FROM samples
