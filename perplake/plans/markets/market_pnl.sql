WITH markets AS (
    SELECT asset, market_debt, net_transfers, fees_paid, market_debt - net_transfers - fees_paid AS net_pnl
    FROM market_states
    JOIN (SELECT asset, coalesce(sum(size), 0) AS net_transfers FROM typed_transfers GROUP BY asset) USING (asset)
    JOIN (SELECT asset, coalesce(sum(fees_paid), 0) AS fees_paid FROM typed_trades GROUP BY asset) USING (asset)
    WHERE block = (SELECT max(block) FROM market_entries)
)
SELECT *, if(abs(net_pnl % 0.02) = 0.005, trunc(net_pnl, 2), round(net_pnl, 2))::DECIMAL(38, 2) AS net_pnl_clean,
       coalesce(sum(net_pnl) OVER (), 0) AS total_net_pnl
FROM markets
