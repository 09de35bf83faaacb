WITH dated AS (
    SELECT *, date_trunc('week', utc_day(ts))::DATE AS week FROM typed_trades WHERE account IS NOT NULL
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, tracking_code) AS cohort_size
    FROM (SELECT DISTINCT ON (account) account, week AS cohort_week, tracking_code FROM dated ORDER BY account, ts, id)
)
SELECT cohort_week, members.tracking_code, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
       count(DISTINCT account) AS active_traders, active_traders / cohort_size AS retention
FROM members JOIN dated USING (account)
GROUP BY 1, 2, 3, 4
