SELECT snapshot_block::BIGINT AS snapshot_block, account, count(*) AS markets, sum(margin) AS margin,
       sum(deposits) AS deposits, sum(withdrawals) AS withdrawals, max(block) AS last_change_block
FROM unnest([7289191, 11236395, 23987945, 72000000, 96833946]) AS snapshots (snapshot_block)
JOIN typed_margins ON snapshot_block BETWEEN block AND last_block
WHERE account IS NOT NULL GROUP BY ALL
