WITH snapshots AS (
    SELECT at_block, account, sum(margin) AS margin, sum(deposits) AS deposits, sum(withdrawals) AS withdrawals
    FROM unnest([7289191, 11236395]) AS blocks (at_block) JOIN typed_margins ON at_block BETWEEN block AND last_block
    GROUP BY ALL
)
SELECT account, e.margin - s.margin - (e.deposits - s.deposits) + e.withdrawals - s.withdrawals AS pnl,
       pnl::DOUBLE / greatest(500, s.margin + e.deposits - s.deposits)::DOUBLE AS pnl_pct
FROM snapshots s JOIN snapshots e USING (account) WHERE s.at_block < e.at_block
