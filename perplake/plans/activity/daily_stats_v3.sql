WITH totals AS (
    SELECT ts, sum(volume) AS volume, sum(trades)::BIGINT AS trades,
           (sum(sum(trades)) OVER (ORDER BY ts))::BIGINT AS cumulative_trades
    FROM typed_buckets WHERE feed = 'v3' AND period = 86400 AND market_id = '0' GROUP BY ts
), visits AS (
    SELECT DISTINCT item ->> 'accountId' AS account, floor(integer_text(item ->> 'timestamp') / 86400) * 86400 AS day_ts
    FROM page_records WHERE entity = 'settledOrders'
)
SELECT totals.*, count(account) FILTER (WHERE day_ts = ts) AS unique_traders,
       count(DISTINCT account) AS cumulative_traders
FROM totals JOIN visits ON day_ts <= ts
GROUP BY ALL HAVING unique_traders > 0
