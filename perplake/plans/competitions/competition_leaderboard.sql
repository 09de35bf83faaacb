WITH ends AS (
    SELECT side, (SELECT first(block ORDER BY ts, block) FROM chain_blocks WHERE ts >= epoch(day)) AS at_block
    FROM (VALUES (-1, DATE '2022-08-16'), (1, DATE '2022-08-23')) dates (side, day)
), counters AS (
    SELECT side, account, total_volume, total_trades, liquidations
    FROM ends JOIN typed_stats ON at_block BETWEEN block AND last_block
), holdings AS (
    SELECT DISTINCT side, at_block AS block, market, account
    FROM ends JOIN typed_positions p ON at_block BETWEEN p.block AND last_block WHERE is_open
), figures AS (
    FROM counters
    UNION ALL BY NAME
    SELECT side, account, margin AS equity, deposits, withdrawals
    FROM ends JOIN typed_margins ON at_block BETWEEN block AND last_block SEMI JOIN counters USING (side, account)
    UNION ALL BY NAME
    SELECT side, account, coalesce(profit_loss, 0) + coalesce(accrued_funding, 0) AS equity
    FROM holdings JOIN typed_details USING (block, market, account)
), results AS (
    SELECT account, coalesce(sum(side * total_volume), 0) AS volume, sum(side * total_trades)::BIGINT AS trades,
           coalesce(sum(side * liquidations), 0)::BIGINT AS liquidations,
           sum(side * (coalesce(equity, 0) + coalesce(withdrawals - deposits, 0))) AS pnl,
           pnl::DOUBLE / greatest(500, sum(coalesce(if(side < 0, equity, 0), 0) + coalesce(side * deposits, 0)))::DOUBLE
               AS pnl_pct
    FROM figures WHERE account IS NOT NULL GROUP BY account
)
SELECT account, CASE WHEN volume > 250000 THEN 'gold' WHEN volume > 50000 THEN 'silver' ELSE 'bronze' END AS tier,
       (dense_rank() OVER (PARTITION BY tier ORDER BY pnl_pct DESC))::INTEGER AS rank, * EXCLUDE (account)
FROM results WHERE trades > 0
