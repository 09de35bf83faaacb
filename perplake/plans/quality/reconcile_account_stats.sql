WITH figures AS (
    SELECT 1 AS side, account, total_trades, liquidations, fees_paid, pnl FROM current_stats
    UNION ALL SELECT -1, account, 1, (order_type = 'Liquidation')::INTEGER, fees_paid, pnl FROM typed_trades
), differences AS (
    SELECT account, sum(DISTINCT side) AS sides, coalesce(sum(side * total_trades), 0)::BIGINT AS trades_diff,
           coalesce(sum(side * liquidations), 0)::BIGINT AS liquidations_diff,
           coalesce(sum(side * fees_paid), 0) AS fees_diff, coalesce(sum(side * pnl), 0) AS pnl_diff
    FROM figures WHERE account IS NOT NULL GROUP BY account
)
SELECT account,
       CASE WHEN sides = 1 THEN 'only_stats' WHEN sides = -1 THEN 'only_trades'
            WHEN trades_diff = 0 AND liquidations_diff = 0 AND fees_diff = 0 AND pnl_diff = 0 THEN 'match'
            ELSE 'differs' END AS status,
       * EXCLUDE (account, sides)
FROM differences
