WITH waits AS (
    SELECT *, CASE WHEN status = 'Filled' THEN
                  ts - (SELECT min(r.ts) FROM order_revisions r WHERE r.id = o.id AND r.status = 'Pending') END AS wait
    FROM current_orders o
)
SELECT market_key, order_type, count(*) AS order_count, count(*) FILTER (WHERE status = 'Filled') AS filled,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled, count(*) FILTER (WHERE status = 'Pending') AS pending,
       filled / order_count AS fill_rate, median(wait) AS median_wait, max(wait) AS max_wait
FROM waits GROUP BY market_key, order_type
