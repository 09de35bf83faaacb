WITH ends (side, at_block) AS (
    SELECT -1, 23987945 UNION ALL SELECT 1, max(block) FROM chain_blocks
), counters AS (
    SELECT side, account, coalesce(sum(total_volume), 0) AS total_volume,
           coalesce(sum(cross_margin_volume), 0) AS cross_volume, coalesce(sum(total_trades), 0) AS total_trades,
           coalesce(sum(liquidations), 0) AS liquidations
    FROM ends JOIN typed_stats ON at_block BETWEEN block AND last_block GROUP BY ALL
), margins AS (
    SELECT side, coalesce(owner, m.account) AS account, sum(margin) AS margin, sum(deposits) AS deposits,
           sum(withdrawals) AS withdrawals
    FROM ends JOIN typed_margins m ON at_block BETWEEN block AND last_block LEFT JOIN owners ON proxy = m.account
    GROUP BY 1, 2
), earlier AS (
    SELECT fields[1] AS account, 'earlier' AS source, plain_decimal(fields[2]) AS volume,
           NULL::DECIMAL(38, 18) AS cross_margin_volume, integer_text(fields[3]) AS trades,
           integer_text(fields[4]) AS liquidations, plain_decimal(fields[5]) AS pnl,
           plain_decimal(fields[6])::DOUBLE AS pnl_pct
    FROM list_lines WHERE entity = 'questList' AND line > 1 AND fields[1] <> ''
)
FROM earlier
UNION ALL
SELECT account, 'new', sum(side * total_volume), sum(side * cross_volume), sum(side * total_trades)::BIGINT,
       sum(side * liquidations)::BIGINT, sum(side * (margin - deposits + withdrawals)) AS pnl,
       pnl::DOUBLE / greatest(500, sum(if(side < 0, margin, 0) + side * deposits))::DOUBLE
FROM counters JOIN margins USING (side, account)
WHERE lower(trim(account, ' ')) NOT IN (SELECT lower(trim(account, ' ')) FROM earlier)
GROUP BY account HAVING sum(side * cross_volume) >= 99
