SELECT *, sum(deposits - withdrawals) OVER (PARTITION BY trader ORDER BY month_start) AS cumulative_net
FROM (
    SELECT coalesce(owner, account) AS trader, date_trunc('month', utc_day(ts))::DATE AS month_start,
           count(DISTINCT account) AS holders, sum(greatest(size, 0)) AS deposits, -sum(least(size, 0)) AS withdrawals
    FROM typed_transfers LEFT JOIN owners ON proxy = account
    WHERE account IS NOT NULL AND size IS NOT NULL GROUP BY ALL)
