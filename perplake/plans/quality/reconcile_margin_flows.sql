WITH counters AS (
    SELECT account, market, sum(deposits) AS deposits, sum(withdrawals) AS withdrawals
    FROM (FROM typed_margins QUALIFY block = max(block) OVER (PARTITION BY id)) GROUP BY ALL
), moved AS (
    SELECT account, market, sum(greatest(size, 0)) AS deposits, -sum(least(size, 0)) AS withdrawals
    FROM typed_transfers GROUP BY ALL
)
SELECT account, market, coalesce(c.deposits, 0) - coalesce(m.deposits, 0) AS deposits_diff,
       coalesce(c.withdrawals, 0) - coalesce(m.withdrawals, 0) AS withdrawals_diff
FROM counters c FULL JOIN moved m USING (account, market)
WHERE account IS NOT NULL AND market IS NOT NULL AND (deposits_diff <> 0 OR withdrawals_diff <> 0)
