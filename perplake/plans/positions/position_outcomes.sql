SELECT asset, date_trunc('month', utc_day(close_ts))::DATE AS month_start, count(*) AS closed,
       count(*) FILTER (WHERE pnl_with_fees_paid > 0) AS profitable,
       count(*) FILTER (WHERE is_liquidated) AS liquidated, coalesce(sum(pnl_with_fees_paid), 0) AS pnl_with_fees_paid,
       median(close_ts - open_ts) AS median_holding_seconds
FROM current_positions WHERE NOT is_open AND asset IS NOT NULL AND close_ts IS NOT NULL
GROUP BY asset, month_start
