WITH visits AS (
    SELECT 'v2' AS feed, account, floor(ts / 86400) * 86400 AS ts FROM trades
    UNION SELECT 'v3', item ->> 'accountId', floor(integer_text(item ->> 'timestamp') / 86400) * 86400
    FROM page_records WHERE entity = 'settledOrders'
), published AS (
    SELECT feed, count(DISTINCT ts) AS records, min(ts) AS first_ts, max(ts) AS last_ts, sum(volume) AS volume,
           sum(trades)::BIGINT AS trades
    FROM typed_buckets SEMI JOIN (FROM visits WHERE account IS NOT NULL) USING (feed, ts)
    WHERE period = 86400 AND if(feed = 'v2', asset = '', market_id = '0') GROUP BY feed
)
SELECT file_name, coalesce(records, 0) AS records, first_ts, last_ts, coalesce(volume, 0) AS volume,
       coalesce(p.trades, 0) AS trades,
       (SELECT nullif(count(DISTINCT account), 0) FROM visits v WHERE v.feed = p.feed AND v.ts <= last_ts)
           AS cumulative_traders
FROM (VALUES ('v2', 'daily_stats.json'), ('v3', 'daily_stats_v3.json')) files (feed, file_name)
LEFT JOIN published p USING (feed)
