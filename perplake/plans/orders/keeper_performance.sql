WITH fills AS (
    SELECT date_trunc('month', utc_day(ts))::DATE AS month_start, keeper,
           ts - (SELECT min(r.ts) FROM order_revisions r WHERE r.id = o.id AND r.status = 'Pending') AS wait
    FROM current_orders o WHERE status = 'Filled' AND keeper IS NOT NULL
)
SELECT month_start, keeper, count(*) AS fills, avg(wait) AS mean_wait, max(wait) AS max_wait,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS fill_share
FROM fills GROUP BY month_start, keeper
