WITH visits AS (
    SELECT *, min(seen) OVER (PARTITION BY account) AS first_seen
    FROM (SELECT DISTINCT account, utc_day(ts) AS seen FROM trades WHERE account IS NOT NULL)
), days AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM visits
)
SELECT day, count(DISTINCT account) FILTER (WHERE seen = day) AS active_1d,
       count(DISTINCT account) FILTER (WHERE seen > day - 7) AS active_7d, count(DISTINCT account) AS active_30d,
       count(DISTINCT account) FILTER (WHERE first_seen = day) AS new_traders,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM days LEFT JOIN visits ON seen BETWEEN day - 29 AND day
GROUP BY day
