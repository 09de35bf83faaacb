WITH holdings AS (
    SELECT DISTINCT marked.block, account, abstract_account, market
    FROM (SELECT DISTINCT block FROM position_details) marked
    JOIN typed_positions p ON marked.block BETWEEN p.block AND p.last_block
    WHERE is_open AND account IS NOT NULL AND abstract_account IS NOT NULL AND market IS NOT NULL
)
SELECT h.block, h.account, count(*) AS holdings, count(*) - count(profit_loss) AS unmarked,
       coalesce(sum(profit_loss), 0) AS upnl, coalesce(sum(accrued_funding), 0) AS funding
FROM holdings h
LEFT JOIN typed_details d ON d.block = h.block AND d.market = h.market AND d.account = h.abstract_account
GROUP BY h.block, h.account
