WITH versions AS (
    SELECT *, coalesce(owner, account) AS trader, date_trunc('week', utc_day(ts))::DATE AS week
    FROM typed_margins LEFT JOIN owners ON proxy = account
), ends AS (
    SELECT week AS week_start, unnest([-1, 1]) AS side, unnest([week, week + 7]) AS moment
    FROM (SELECT DISTINCT week FROM versions)
), states AS (
    SELECT week_start, side, id, max(block) AS block FROM ends JOIN versions ON week < moment GROUP BY ALL
), results AS (
    SELECT week_start, trader, sum(side * (margin - deposits + withdrawals)) AS gained,
           sum(if(side < 0, margin, 0) + side * deposits) AS capital
    FROM states JOIN versions USING (id, block) GROUP BY ALL
)
SELECT week_start, trader, coalesce(gained, 0) AS pnl, pnl::DOUBLE / greatest(500, capital)::DOUBLE AS pnl_pct,
       (dense_rank() OVER (PARTITION BY week_start ORDER BY pnl_pct DESC))::INTEGER AS rank
FROM (SELECT DISTINCT week AS week_start, trader FROM versions WHERE trader IS NOT NULL)
LEFT JOIN results USING (week_start, trader)
